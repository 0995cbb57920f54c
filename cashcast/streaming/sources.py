"""Streaming reads of the stored tables and idempotent per-batch writes.

A stored table is either one Parquet file or a folder of part files. The
file stream source only watches folders, so a one-file table is streamed
from its folder with a file-name filter; new files landing there are picked
up by later triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cashcast.sources.tables import read_table, table_path
from cashcast.storage import is_folder


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the stored table ``name``, with the table's own schema."""
    path = table_path(data_dir, name)
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def stream_folder(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder of the log.

    The folder is named by the batch id and overwritten, so a batch replayed
    after a failure (Structured Streaming re-runs the last uncommitted batch
    with the same id and input) replaces its earlier partial write instead of
    adding to it.
    """
    df.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """Every written batch of a log with its ``batch_id``, or no rows if nothing was written yet."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not is_folder(spark, log_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(log_dir)
