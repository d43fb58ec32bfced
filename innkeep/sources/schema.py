"""Declared schemas of the twelve hotel tables.

Ids are ``bigint``, money is ``decimal(10,2)``, planned dates are ``date`` and
recorded times are ``timestamp_ntz`` (wall clock without a zone).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
SUM_MONEY = DecimalType(38, 2)

LOCATION = StructType(
    [
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("srid", IntegerType()),
    ]
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "room_statuses": _schema(("status_id", LongType()), ("status_name", StringType())),
    "payment_methods": _schema(("payment_method_id", LongType()), ("method_name", StringType())),
    "hotels": _schema(
        ("hotel_id", LongType()),
        ("hotel_name", StringType()),
        ("address", StringType()),
        ("phone", StringType()),
        ("email", StringType()),
        ("stars", IntegerType()),
        ("total_rooms", IntegerType()),
        ("location", LOCATION),
    ),
    "room_types": _schema(
        ("room_type_id", LongType()), ("type_name", StringType()), ("capacity", IntegerType())
    ),
    "hotel_room_prices": _schema(
        ("hotel_id", LongType()), ("room_type_id", LongType()), ("price", MONEY)
    ),
    "rooms": _schema(
        ("room_id", LongType()),
        ("hotel_id", LongType()),
        ("room_type_id", LongType()),
        ("room_number", StringType()),
        ("floor", IntegerType()),
        ("status_id", LongType()),
    ),
    "guests": _schema(
        ("guest_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("passport_number", StringType()),
        ("phone", StringType()),
        ("email", StringType()),
    ),
    "reservations": _schema(
        ("reservation_id", LongType()),
        ("hotel_id", LongType()),
        ("room_id", LongType()),
        ("guest_id", LongType()),
        ("check_in_plan", DateType()),
        ("check_out_plan", DateType()),
        ("reservation_date", TimestampNTZType()),
    ),
    "check_info": _schema(
        ("check_in_id", LongType()),
        ("reservation_id", LongType()),
        ("check_in_fact", TimestampNTZType()),
        ("check_out_fact", TimestampNTZType()),
    ),
    "services": _schema(
        ("service_id", LongType()), ("service_name", StringType()), ("service_price", MONEY)
    ),
    "guest_services": _schema(
        ("guest_service_id", LongType()),
        ("check_in_id", LongType()),
        ("service_id", LongType()),
        ("service_date", TimestampNTZType()),
        ("quantity", IntegerType()),
    ),
    "payments": _schema(
        ("payment_id", LongType()),
        ("reservation_id", LongType()),
        ("payment_date", TimestampNTZType()),
        ("amount", MONEY),
        ("payment_method_id", LongType()),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Bookings that were called off leave ``reservations`` for a table beside the database's own twelve.
SCHEMAS["cancelled_reservations"] = _schema(
    *[(f.name, f.dataType) for f in SCHEMAS["reservations"].fields],
    ("cancelled_at", TimestampNTZType()),
    ("deposit", MONEY),
    ("refund", MONEY),
)

# Primary key columns of each table.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "room_statuses": ("status_id",),
    "payment_methods": ("payment_method_id",),
    "hotels": ("hotel_id",),
    "room_types": ("room_type_id",),
    "hotel_room_prices": ("hotel_id", "room_type_id"),
    "rooms": ("room_id",),
    "guests": ("guest_id",),
    "reservations": ("reservation_id",),
    "check_info": ("check_in_id",),
    "services": ("service_id",),
    "guest_services": ("guest_service_id",),
    "payments": ("payment_id",),
}

# Unique keys besides the primary keys.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("rooms", ("hotel_id", "room_number")),
    ("guests", ("passport_number",)),
    ("check_info", ("reservation_id",)),
)

# Columns declared NOT NULL, primary keys aside.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "room_statuses": ("status_name",),
    "payment_methods": ("method_name",),
    "hotels": ("hotel_name",),
    "room_types": ("type_name",),
    "hotel_room_prices": ("hotel_id", "room_type_id"),
    "rooms": ("hotel_id", "room_type_id", "room_number", "status_id"),
    "guests": (),
    "reservations": ("hotel_id", "room_id", "guest_id", "check_in_plan", "check_out_plan"),
    "check_info": (),
    "services": (),
    "guest_services": ("check_in_id", "service_id"),
    "payments": ("reservation_id", "payment_method_id"),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("hotel_room_prices", "hotel_id", "hotels", "hotel_id"),
    ("hotel_room_prices", "room_type_id", "room_types", "room_type_id"),
    ("rooms", "hotel_id", "hotels", "hotel_id"),
    ("rooms", "room_type_id", "room_types", "room_type_id"),
    ("rooms", "status_id", "room_statuses", "status_id"),
    ("reservations", "hotel_id", "hotels", "hotel_id"),
    ("reservations", "room_id", "rooms", "room_id"),
    ("reservations", "guest_id", "guests", "guest_id"),
    ("check_info", "reservation_id", "reservations", "reservation_id"),
    ("guest_services", "check_in_id", "check_info", "check_in_id"),
    ("guest_services", "service_id", "services", "service_id"),
    ("payments", "reservation_id", "reservations", "reservation_id"),
    ("payments", "payment_method_id", "payment_methods", "payment_method_id"),
)

# Declared widths of text columns: (table, column, maximum characters).
TEXT_WIDTHS: tuple[tuple[str, str, int], ...] = (
    ("room_statuses", "status_name", 50),
    ("payment_methods", "method_name", 50),
    ("hotels", "hotel_name", 100),
    ("hotels", "address", 255),
    ("hotels", "phone", 20),
    ("hotels", "email", 100),
    ("room_types", "type_name", 50),
    ("rooms", "room_number", 10),
    ("guests", "first_name", 50),
    ("guests", "last_name", 50),
    ("guests", "passport_number", 20),
    ("guests", "phone", 20),
    ("guests", "email", 100),
    ("services", "service_name", 100),
)
