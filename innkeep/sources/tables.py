"""Reading and writing the twelve hotel tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.sources.schema import SCHEMAS, TABLE_NAMES


@dataclass(frozen=True)
class Tables:
    """The hotel database as lazy DataFrames, one per table."""

    room_statuses: DataFrame
    payment_methods: DataFrame
    hotels: DataFrame
    room_types: DataFrame
    hotel_room_prices: DataFrame
    rooms: DataFrame
    guests: DataFrame
    reservations: DataFrame
    check_info: DataFrame
    services: DataFrame
    guest_services: DataFrame
    payments: DataFrame

    def replace(self, **changed: DataFrame) -> "Tables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changed)
        return Tables(**values)

    def items(self):
        return [(name, getattr(self, name)) for name in TABLE_NAMES]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` by name and cast them to their types.

    A missing column fails analysis, and under ANSI mode a value that cannot
    take its declared type fails the job; no row is dropped or changed.
    """
    schema = SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(path: str, table: str, suffix: str = ".parquet") -> str:
    return os.path.join(path, f"{table}{suffix}")


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
               suffix: str = ".parquet") -> DataFrame:
    return conform(spark.read.format(fmt).load(table_path(path, table, suffix)), table)


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet",
                suffix: str = ".parquet") -> Tables:
    """Read the twelve tables under ``path`` (``<path>/<table><suffix>``) with declared types."""
    return Tables(**{name: read_table(spark, path, name, fmt, suffix) for name in TABLE_NAMES})


def write_tables(t: Tables, path: str, mode: str = "errorifexists") -> None:
    """Write every table of ``t`` to ``<path>/<table>`` as Parquet."""
    for name, df in t.items():
        df.write.mode(mode).parquet(os.path.join(path, name))
