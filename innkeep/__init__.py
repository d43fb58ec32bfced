"""innkeep: hotel-chain analytics on Spark DataFrames.

Every operator takes DataFrames (usually a :class:`innkeep.sources.tables.Tables`
bundle) and returns a lazy DataFrame built from native Spark expressions, so
Catalyst prunes columns, pushes filters into the Parquet scans and picks join
strategies, and the work scales with the cluster.
"""

__version__ = "0.1.0"
