"""The write path: defaults, ids, appends and corrections of stored tables.

Parquet tables cannot be updated in place, so a change is written as a new
table version; the input is never overwritten by the job that reads it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.exprs import as_datetime, ts
from innkeep.plans.ranking import global_row_number
from innkeep.sources.schema import SCHEMAS
from innkeep.sources.tables import conform

# Columns filled when a new row omits them: the recorded times take "now", quantity 1.
DEFAULTS: dict[str, dict[str, object]] = {
    "reservations": {"reservation_date": "now"},
    "guest_services": {"service_date": "now", "quantity": 1},
    "payments": {"payment_date": "now"},
}


def apply_defaults(rows: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Fill the columns ``rows`` omits with their declared defaults.

    Only absent columns are filled; an explicit NULL stays NULL. Declared
    columns come first, in order and with their types; other columns follow.
    """
    now = as_datetime(now)
    fill = {}
    for column, value in DEFAULTS.get(table, {}).items():
        if column not in rows.columns:
            fill[column] = ts(now) if value == "now" else F.lit(value)
    out = rows.withColumns(fill) if fill else rows
    declared = [f for f in SCHEMAS[table].fields if f.name in out.columns]
    names = {f.name for f in declared}
    extra = [c for c in out.columns if c not in names]
    return out.select(*[F.col(f.name).cast(f.dataType) for f in declared], *extra)


def assign_ids(rows: DataFrame, existing: DataFrame, id_col: str, order_by: list[str],
               start_after: int | None = None) -> DataFrame:
    """Give ``rows`` consecutive ids after the current maximum of ``existing[id_col]``.

    Ids follow ``order_by``; the first id is 1 on an empty table. The global
    numbering is done without a single-partition window: rows are range
    partitioned on the order, numbered inside each range, and shifted by the
    sizes of the earlier ranges (one row per range).
    """
    if start_after is None:
        start_after = existing.agg(F.max(id_col)).first()[0] or 0
    order = [F.col(c).asc_nulls_first() for c in order_by]
    numbered = global_row_number(rows, order, "_position")
    return numbered.withColumn(id_col, (F.col("_position") + F.lit(int(start_after))).cast("long")).drop("_position")


def append_rows(rows: DataFrame, table: str, path: str) -> DataFrame:
    """Append ``rows`` to the stored table at ``path``, matching columns by name; return it read back."""
    conform(rows, table).write.mode("append").parquet(path)
    return conform(rows.sparkSession.read.parquet(path), table)


def correct_checkouts(check_info: DataFrame, fixes: DataFrame) -> DataFrame:
    """Overwrite ``check_out_fact`` by ``check_in_id`` from ``fixes(check_in_id, check_out_fact)``.

    Unknown ids change nothing; every stored row is kept, repeats included.
    Applying the same fixes twice gives the same table.
    """
    f = fixes.groupBy("check_in_id").agg(F.max("check_out_fact").alias("_fix"))
    return check_info.join(f, "check_in_id", "left").select(
        "check_in_id", "reservation_id", "check_in_fact",
        F.when(F.col("_fix").isNotNull(), F.col("_fix")).otherwise(F.col("check_out_fact")).alias("check_out_fact"),
    )
