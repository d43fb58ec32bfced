"""Build small hotel databases in tests from literal rows."""

from __future__ import annotations

from innkeep.sources.schema import SCHEMAS, TABLE_NAMES
from innkeep.sources.tables import Tables


def make_tables(spark, **rows) -> Tables:
    """A :class:`Tables` whose tables hold the given rows (tuples in declared column order)."""
    unknown = set(rows) - set(TABLE_NAMES)
    assert not unknown, unknown
    return Tables(**{name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in TABLE_NAMES})
