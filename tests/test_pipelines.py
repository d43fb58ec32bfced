"""Publishing jobs write what the operators compute, and read back the same rows."""

import datetime as dt
import os

from innkeep.operators import views
from innkeep.plans import pipelines
from innkeep.sources.schema import TABLE_NAMES
from innkeep.sources.tables import load_tables

AS_OF = dt.datetime(2026, 1, 31, 12, 0)


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_dashboard_datasets_equal_direct_results(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    published = {r.dataset: r for r in pipelines.refresh_dashboard_datasets(t, AS_OF, scratch).collect()}
    direct = pipelines.dashboard_datasets(t, AS_OF)
    assert set(published) == set(direct)
    for name, df in direct.items():
        written = spark.read.parquet(published[name].path)
        assert written.columns == df.columns, name
        assert _multiset(written) == _multiset(df), name
        assert published[name].row_count == df.count()


def test_register_views_counts(spark, sf001):
    t = load_tables(spark, sf001)
    counts = {r.view_name: r.row_count for r in views.register_views(spark, t, AS_OF).collect()}
    assert set(counts) == set(views.VIEW_NAMES)
    for name in views.VIEW_NAMES:
        assert spark.table(name).count() == counts[name]


def test_load_hotel_tables_round_trip(spark, data_dir, scratch):
    source = os.path.join(data_dir, "odd")
    counts = {r.table_name: (r.rows_read, r.rows_written)
              for r in pipelines.load_hotel_tables(spark, source, scratch).collect()}
    assert set(counts) == set(TABLE_NAMES)
    t = load_tables(spark, source)
    for name in TABLE_NAMES:
        rows = _multiset(getattr(t, name))
        assert counts[name] == (len(rows), len(rows))
        assert _multiset(spark.read.parquet(os.path.join(scratch, name))) == rows


def test_load_fails_on_missing_column(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    spark.createDataFrame([(1, "x")], "hotel_id bigint, hotel_name string").write.parquet(f"{scratch}/hotels.parquet")
    from innkeep.sources.tables import read_table

    with pytest.raises(AnalysisException):
        read_table(spark, scratch, "hotels").collect()
