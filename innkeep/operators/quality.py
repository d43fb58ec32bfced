"""Data-quality checks: every declared constraint, run as a job that returns violations.

Each check returns ``(table_name, rule, row_key)`` rows, where ``row_key`` is
the row's primary key as text (ids in decimal digits; the two parts of the
price key joined by a comma). Values are tested as stored: no trimming, case
folding or Unicode normalisation.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.exprs import money
from innkeep.plans.measured import dealt_by_key, rows_without_match
from innkeep.sources.schema import (
    FOREIGN_KEYS,
    NOT_NULL,
    PRIMARY_KEYS,
    TABLE_NAMES,
    TEXT_WIDTHS,
    UNIQUE_KEYS,
)
from innkeep.sources.tables import Tables

# Value rules: (table, rule name, tested column, condition that must hold). NULL passes.
CHECK_RULES = (
    ("hotels", "check:stars", "stars", lambda c: c.between(1, 5)),
    ("hotels", "check:total_rooms", "total_rooms", lambda c: c > 0),
    ("room_types", "check:capacity", "capacity", lambda c: c > 0),
    ("hotel_room_prices", "check:price", "price", lambda c: c > 0),
    ("reservations", "check:check_out_plan", "check_out_plan", lambda c: c > F.col("check_in_plan")),
    ("services", "check:service_price", "service_price", lambda c: c > 0),
    ("guest_services", "check:quantity", "quantity", lambda c: c > 0),
    ("payments", "check:amount", "amount", lambda c: c > 0),
)

_COLUMNS = ["table_name", "rule", "row_key"]


def row_key(table: str) -> F.Column:
    """The primary key as text; NULL when a key part is NULL."""
    return F.concat(*_key_parts(table))


def _key_parts(table: str) -> list[F.Column]:
    parts: list[F.Column] = []
    for i, k in enumerate(PRIMARY_KEYS[table]):
        if i:
            parts.append(F.lit(","))
        parts.append(F.col(k).cast("string"))
    return parts


def _union(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [f.select(*columns) for f in frames])


def null_violations(t: Tables) -> DataFrame:
    """NULLs in NOT NULL columns or in any primary-key column, one row per row and column."""
    frames = []
    for table in TABLE_NAMES:
        cols = list(dict.fromkeys(PRIMARY_KEYS[table] + NOT_NULL[table]))
        df = getattr(t, table)
        flags = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in cols]))
        frames.append(
            df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))
            .select(F.lit(table).alias("table_name"), F.explode(flags).alias("rule"), row_key(table).alias("row_key"))
        )
    return _union(frames, _COLUMNS).distinct()


def key_violations(t: Tables) -> DataFrame:
    """Every primary or unique key value that occurs in two or more rows, with its count.

    NULLs group together; a pair's NULL part shows as empty text, a
    single-column NULL value as NULL.
    """
    keys = [(table, PRIMARY_KEYS[table]) for table in TABLE_NAMES] + list(UNIQUE_KEYS)
    frames = []
    for table, cols in keys:
        df = dealt_by_key(getattr(t, table).select(*cols), *cols)
        counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
        if len(cols) == 1:
            key = F.col(cols[0]).cast("string")
        else:
            key = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        frames.append(
            counted.select(
                F.lit(table).alias("table_name"), F.lit("unique:" + ",".join(cols)).alias("rule"),
                key.alias("row_key"), "occurrences",
            )
        )
    return _union(frames, _COLUMNS + ["occurrences"])


def orphan_violations(t: Tables) -> DataFrame:
    """Rows whose non-NULL foreign key names no parent row, one row per row and reference."""
    frames = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        c = getattr(t, child).select(*dict.fromkeys([column, *PRIMARY_KEYS[child]])).where(F.col(column).isNotNull())
        p = getattr(t, parent).select(F.col(parent_key).alias(column))
        frames.append(
            rows_without_match(c, p, column).select(
                F.lit(child).alias("table_name"), F.lit(f"foreign_key:{column}").alias("rule"),
                row_key(child).alias("row_key"),
            )
        )
    return _union(frames, _COLUMNS).distinct()


def check_violations(t: Tables) -> DataFrame:
    """Rows breaking one of the eight value rules; a NULL tested value passes."""
    frames = []
    for table, rule, column, holds in CHECK_RULES:
        df = getattr(t, table)
        frames.append(
            df.where(F.col(column).isNotNull() & ~F.coalesce(holds(F.col(column)), F.lit(True))).select(
                F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), row_key(table).alias("row_key")
            )
        )
    return _union(frames, _COLUMNS).distinct()


def length_violations(t: Tables) -> DataFrame:
    """Text longer than its declared width, counted in Unicode code points, untrimmed."""
    frames = []
    for table in dict.fromkeys(table for table, _, _ in TEXT_WIDTHS):
        widths = [(column, width) for name, column, width in TEXT_WIDTHS if name == table]
        # One pass per table: each row lists the columns that are too long.
        found = F.array_compact(F.array(*[
            F.when(F.length(column) > width, F.struct(F.lit(f"length:{column}").alias("rule"), F.length(column).alias("length")))
            for column, width in widths
        ]))
        frames.append(
            getattr(t, table).where(reduce(lambda a, b: a | b, [F.length(column) > width for column, width in widths]))
            .select(row_key(table).alias("row_key"), F.explode(found).alias("found"))
            .select(F.lit(table).alias("table_name"), "found.rule", "row_key", "found.length")
        )
    return _union(frames, _COLUMNS + ["length"]).distinct()


def all_violations(t: Tables) -> DataFrame:
    """The union of the five checks on their shared columns, without repeats."""
    parts = [null_violations(t), key_violations(t), orphan_violations(t), check_violations(t), length_violations(t)]
    return _union(parts, _COLUMNS).distinct()


def clean_table(t: Tables, table: str, violations: DataFrame) -> DataFrame:
    """Rows of ``table`` that are not flagged in ``violations``, the result of :func:`all_violations`.

    A repeated key value flags every row that carries it.
    """
    df = getattr(t, table)
    own = violations.where(F.col("table_name") == table)
    flagged = own.where(~F.col("rule").startswith("unique:") & F.col("row_key").isNotNull())
    out = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in PRIMARY_KEYS[table]]))
    out = out.withColumn("_key", row_key(table)).join(flagged.select(F.col("row_key").alias("_key")), "_key", "left_anti")
    for key in [PRIMARY_KEYS[table]] + [cols for name, cols in UNIQUE_KEYS if name == table]:
        if len(key) == 1:
            repeated = own.where(F.col("rule") == f"unique:{key[0]}").select(F.col("row_key").alias("_value0"))
        else:  # The text of a longer key does not tell a NULL part from an empty one.
            repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(
                *[F.col(k).cast("string").alias(f"_value{i}") for i, k in enumerate(key)])
        same = [F.col(k).cast("string").eqNullSafe(F.col(f"_value{i}")) for i, k in enumerate(key)]
        out = out.join(repeated, reduce(lambda a, b: a & b, same), "left_anti")
    return out.select(df.columns)


def data_quality_audit(t: Tables, path: str) -> DataFrame:
    """Run all checks, write the violations table and a clean copy of each table under ``path``.

    The checks run once; the clean copies leave out what the written table flags.
    Returns the violations table read back.
    """
    from concurrent.futures import ThreadPoolExecutor

    violations_path = os.path.join(path, "violations")
    all_violations(t).write.parquet(violations_path)
    violations = t.hotels.sparkSession.read.parquet(violations_path)
    # The twelve copies are independent; a few threads let their jobs run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for f in [pool.submit(clean_table(t, name, violations).write.parquet, os.path.join(path, "clean", name))
                  for name in TABLE_NAMES]:
            f.result()
    return violations


def payment_replays(payments: DataFrame) -> DataFrame:
    """One row per distinct payment row with the number of identical copies."""
    cols = payments.columns
    return payments.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def hotel_room_mismatch(t: Tables) -> DataFrame:
    """Bookings whose booked hotel differs from the hotel of their (known) room."""
    rooms = t.rooms.select("room_id", F.col("hotel_id").alias("room_hotel_id"))
    return (
        t.reservations.select("reservation_id", F.col("hotel_id").alias("booked_hotel_id"), "room_id")
        .join(rooms, "room_id")
        .where(F.col("booked_hotel_id") != F.col("room_hotel_id"))
        .select("reservation_id", "booked_hotel_id", "room_id", "room_hotel_id")
    )


def unpriced_bookings(t: Tables) -> DataFrame:
    """Bookings of known rooms with no price row for (booked hotel, room's type)."""
    return (
        t.reservations.select("reservation_id", "hotel_id", "room_id")
        .join(t.rooms.select("room_id", "room_type_id"), "room_id")
        .join(t.hotel_room_prices.select("hotel_id", "room_type_id"), ["hotel_id", "room_type_id"], "left_anti")
        .select("reservation_id", "hotel_id", "room_type_id")
    )


def rate_parity(t: Tables) -> DataFrame:
    """Bookings whose hotel has no price for the room's type although other hotels do, with the gap of theirs.

    NULL, 0 and negative values are no price.
    """
    prices = t.hotel_room_prices.where(F.col("price") > 0)
    elsewhere = prices.groupBy("room_type_id").agg(
        F.count_distinct("hotel_id").alias("other_hotels"),
        F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"))
    return (
        t.reservations.select("reservation_id", "hotel_id", "room_id")
        .join(t.rooms.select("room_id", "room_type_id"), "room_id")
        .join(prices.select("hotel_id", "room_type_id"), ["hotel_id", "room_type_id"], "left_anti")
        .join(elsewhere, "room_type_id")
        .select("reservation_id", "hotel_id", "room_type_id", "other_hotels", "lowest_price", "highest_price",
                money(F.col("highest_price") - F.col("lowest_price")).alias("price_gap"))
    )


RATE_PARITY_SQL = """
WITH p AS (SELECT DISTINCT hotel_id, room_type_id, price FROM hotel_room_prices WHERE price > 0)
SELECT r.reservation_id, r.hotel_id, ro.room_type_id, count(DISTINCT p.hotel_id)::BIGINT AS other_hotels,
  min(p.price) AS lowest_price, max(p.price) AS highest_price, (max(p.price) - min(p.price))::DECIMAL(38,2) AS price_gap
FROM reservations r JOIN rooms ro ON ro.room_id = r.room_id JOIN p ON p.room_type_id = ro.room_type_id
GROUP BY 1, 2, 3 HAVING NOT bool_or(p.hotel_id = r.hotel_id)
"""


def service_lines_outside_stay(t: Tables) -> DataFrame:
    """Service lines dated before their stay began or after it ended (open stays have no end)."""
    lines = t.guest_services.where(F.col("service_date").isNotNull()).select(
        "guest_service_id", "check_in_id", "service_date"
    )
    rows = lines.join(t.check_info.select("check_in_id", "check_in_fact", "check_out_fact"), "check_in_id")
    position = (
        F.when(F.col("service_date") < F.col("check_in_fact"), "before")
        .when(F.col("check_out_fact").isNotNull() & (F.col("service_date") > F.col("check_out_fact")), "after")
    )
    return rows.select(
        "guest_service_id", "check_in_id", "service_date", "check_in_fact", "check_out_fact", position.alias("position")
    ).where(F.col("position").isNotNull())


HOTEL_ROOM_MISMATCH_SQL = """
SELECT r.reservation_id, r.hotel_id AS booked_hotel_id, r.room_id, ro.hotel_id AS room_hotel_id
FROM reservations r JOIN rooms ro ON ro.room_id = r.room_id WHERE r.hotel_id <> ro.hotel_id
"""

UNPRICED_BOOKINGS_SQL = """
SELECT r.reservation_id, r.hotel_id, ro.room_type_id
FROM reservations r JOIN rooms ro ON ro.room_id = r.room_id
WHERE NOT EXISTS (SELECT 1 FROM hotel_room_prices p WHERE p.hotel_id = r.hotel_id AND p.room_type_id = ro.room_type_id)
"""

SERVICE_LINES_OUTSIDE_STAY_SQL = """
SELECT g.guest_service_id, g.check_in_id, g.service_date, c.check_in_fact, c.check_out_fact,
  CASE WHEN g.service_date < c.check_in_fact THEN 'before' ELSE 'after' END AS position
FROM guest_services g JOIN check_info c ON c.check_in_id = g.check_in_id
WHERE g.service_date IS NOT NULL AND (g.service_date < c.check_in_fact
  OR (c.check_out_fact IS NOT NULL AND g.service_date > c.check_out_fact))
"""

PAYMENT_REPLAYS_SQL = """
SELECT payment_id, reservation_id, payment_date, amount, payment_method_id, count(*)::BIGINT AS copies
FROM payments GROUP BY ALL
"""


def _sql_key(table: str) -> str:
    return " || ',' || ".join(f"{k}::VARCHAR" for k in PRIMARY_KEYS[table])


_CHECK_SQL = {
    "check:stars": "stars BETWEEN 1 AND 5",
    "check:total_rooms": "total_rooms > 0",
    "check:capacity": "capacity > 0",
    "check:price": "price > 0",
    "check:check_out_plan": "check_out_plan > check_in_plan",
    "check:service_price": "service_price > 0",
    "check:quantity": "quantity > 0",
    "check:amount": "amount > 0",
}

NULL_VIOLATIONS_SQL = "\nUNION\n".join(
    f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, {_sql_key(table)} AS row_key FROM {table} "
    f"WHERE {c} IS NULL"
    for table in TABLE_NAMES
    for c in dict.fromkeys(PRIMARY_KEYS[table] + NOT_NULL[table])
)

KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, 'unique:{','.join(cols)}' AS rule, "
    + (f"{cols[0]}::VARCHAR" if len(cols) == 1 else " || ',' || ".join(f"coalesce({c}::VARCHAR, '')" for c in cols))
    + f" AS row_key, count(*)::BIGINT AS occurrences FROM {table} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for table, cols in [(t, PRIMARY_KEYS[t]) for t in TABLE_NAMES] + list(UNIQUE_KEYS)
)

ORPHAN_VIOLATIONS_SQL = "\nUNION\n".join(
    f"SELECT '{child}' AS table_name, 'foreign_key:{column}' AS rule, {_sql_key(child)} AS row_key FROM {child} c "
    f"WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})"
    for child, column, parent, key in FOREIGN_KEYS
)

CHECK_VIOLATIONS_SQL = "\nUNION\n".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, {_sql_key(table)} AS row_key FROM {table} "
    f"WHERE {column} IS NOT NULL AND NOT ({_CHECK_SQL[rule]})"
    for table, rule, column, _ in CHECK_RULES
)

LENGTH_VIOLATIONS_SQL = "\nUNION\n".join(
    f"SELECT '{table}' AS table_name, 'length:{column}' AS rule, {_sql_key(table)} AS row_key, "
    f"length({column})::INTEGER AS length FROM {table} WHERE length({column}) > {width}"
    for table, column, width in TEXT_WIDTHS
)

DATA_QUALITY_AUDIT_SQL = "SELECT DISTINCT table_name, rule, row_key FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT table_name, rule, row_key FROM ({sql})"
    for sql in (NULL_VIOLATIONS_SQL, KEY_VIOLATIONS_SQL, ORPHAN_VIOLATIONS_SQL, CHECK_VIOLATIONS_SQL,
                LENGTH_VIOLATIONS_SQL)
) + "\n)"
