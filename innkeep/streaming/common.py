"""Shared pieces of the streaming jobs.

Each job reads a table as a file stream and handles every micro-batch in
``foreachBatch``. Whatever a batch writes goes to a ``batch=<id>`` folder
that is overwritten if the batch is replayed after a failure, and a batch
reads only the output of earlier batches; so a replay gives the same
result and a restart from the checkpoint neither loses nor doubles rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from innkeep.sources.schema import SCHEMAS
from innkeep.sources.tables import table_path


def read_table_stream(spark: SparkSession, folder: str, table: str, suffix: str = ".parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<folder>/<table><suffix>``, one file or a folder of part files, with its declared schema.

    A missing table is an error.
    """
    path = table_path(folder, table, suffix)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{table}{suffix}"):
        return reader.option("pathGlobFilter", f"{table}{suffix}").parquet(folder)
    return reader.parquet(path)


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's output, replacing what a failed attempt of the same batch left."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """All batch outputs under ``root`` (only batches before ``before`` if given); empty if none yet."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long"))
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The output of the most recent batch under ``root``."""
    df = spark.read.parquet(root)
    last = df.agg(F.max("batch")).first()[0]
    return df.where(F.col("batch") == last).drop("batch")


def run_until_caught_up(writer, checkpoint: str):
    """Start ``writer`` with an available-now trigger and wait until every file is processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
