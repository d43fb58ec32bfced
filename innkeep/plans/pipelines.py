"""Multi-step jobs that read the tables, run operators and publish tables."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators import quality, reports, views
from innkeep.sources.schema import TABLE_NAMES
from innkeep.sources.tables import Tables, read_table


def run_concurrently(tasks: Iterable[Callable[[], object]], workers: int = 4) -> list:
    """Run independent Spark actions from a few threads so their jobs share the cluster.

    Small tables leave most task slots idle when written one after another;
    Spark schedules jobs submitted from several threads side by side.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]


def load_hotel_tables(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                      suffix: str = ".parquet") -> DataFrame:
    """Read the twelve tables with their declared schemas and write each under ``target/<table>``.

    A missing column or a value that cannot take its declared type fails the
    job. Returns rows read and rows written (counted on the written table).
    """
    def load(name: str):
        df = read_table(spark, source, name, fmt, suffix)
        out = os.path.join(target, name)
        df.write.parquet(out)
        read_rows = spark.read.format(fmt).load(os.path.join(source, f"{name}{suffix}")).count()
        return name, read_rows, spark.read.parquet(out).count()

    counts = run_concurrently([lambda n=name: load(n) for name in TABLE_NAMES])
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")


def data_quality_audit(t: Tables, target: str) -> DataFrame:
    """All constraint checks; writes ``violations`` and ``clean/<table>`` under ``target``."""
    return quality.data_quality_audit(t, target)


def publish_hotel_performance(t: Tables, start, end, target: str) -> DataFrame:
    """Write the period KPI table to ``target`` and return it read back."""
    reports.hotel_performance(t, start, end).write.parquet(target)
    return t.hotels.sparkSession.read.parquet(target)


def dashboard_datasets(t: Tables, as_of: dt.datetime, lines: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every dataset behind the dashboards, by name; ``lines`` reuses a materialised service_lines."""
    out = views.build_views(t, as_of, lines)
    out.update(
        {
            "service_sales_by_hotel": reports.service_sales_by_hotel(t, lines=lines),
            "service_sales_by_date": reports.service_sales_by_date(t, lines=lines),
            "service_sales_mix": reports.service_sales_mix(t, lines=lines),
            "hotel_geo_anomalies": reports.hotel_geo_anomalies(t, as_of),
            "top_spender_by_hotel": reports.top_spender_by_hotel(t),
            "hotel_performance": reports.hotel_performance(t, as_of=as_of),
            "plan_vs_actual": reports.plan_vs_actual(t, *reports.report_period(as_of=as_of)),
            "arrival_report": reports.arrival_report(t, as_of.date()),
            "arrival_summary": reports.arrival_summary(t, as_of.date()),
        }
    )
    return out


def refresh_dashboard_datasets(t: Tables, as_of: dt.datetime, target: str) -> DataFrame:
    """Rebuild every dashboard dataset for one as-of time and publish it as ``target/<name>``.

    The enriched service lines are written first and every dataset built on
    them reads the written table, so the line joins run once. Returns one
    row per dataset with its path and row count.
    """
    spark = t.hotels.sparkSession
    lines_path = os.path.join(target, "service_lines")
    views.service_lines(t).write.parquet(lines_path)
    lines = spark.read.parquet(lines_path)
    def publish(name: str, df: DataFrame):
        path = os.path.join(target, name)
        df.write.parquet(path)
        return name, path, spark.read.parquet(path).count()

    datasets = {k: v for k, v in dashboard_datasets(t, as_of, lines).items() if k != "service_lines"}
    rows = [("service_lines", lines_path, lines.count())]
    rows += run_concurrently([lambda n=name, d=df: publish(n, d) for name, df in datasets.items()])
    return spark.createDataFrame(rows, "dataset string, path string, row_count bigint")


def publish_profitability(t: Tables, target: str, start=None, end=None, as_of=None) -> DataFrame:
    """Write the profitability report to ``target`` and return it read back; either bound may be left out."""
    reports.profitability(t, start, end, as_of).write.parquet(target)
    return t.hotels.sparkSession.read.parquet(target)


def publish_arrivals(t: Tables, day: dt.date, target: str) -> DataFrame:
    """Write the day's arrivals to ``target/list`` and their summary to ``target/summary``.

    Returns arrivals, nights and planned revenue per booked hotel and arrival status.
    """
    path = os.path.join(target, "list")
    reports.arrivals(t, day).write.parquet(path)
    listed = t.hotels.sparkSession.read.parquet(path)
    reports.summarise_arrivals(listed).write.parquet(os.path.join(target, "summary"))
    return listed.groupBy("hotel_id", "arrival_status").agg(
        F.count(F.lit(1)).alias("arrivals"), F.sum("nights").cast("long").alias("nights"),
        F.sum("stay_amount").cast("decimal(38,2)").alias("stay_amount"))


def publish_deduplicated_payments(payments: DataFrame, target: str) -> DataFrame:
    """Write payments with exact replays collapsed; return each distinct row with its copy count."""
    counted = quality.payment_replays(payments)
    counted.write.parquet(target)
    return payments.sparkSession.read.parquet(target)


LOAD_HOTEL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written FROM {name}"
    for name in TABLE_NAMES
)
