"""File-based streaming sources."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reelrank.sources.lines import line_separator


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories with an explicit schema."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def watch_text(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Stream UTF-8 text files from ``folder`` and its subdirectories as (``file_name``, ``line``)."""
    raw_df = _create_stream_reader(spark, files_per_batch).text(
        folder, lineSep=line_separator(line_end)
    )
    return raw_df.selectExpr("_metadata.file_name", "make_valid_utf8(value) AS line")


def replay_as_stream(df: DataFrame, folder: str, batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as several micro-batches to backfill a streaming job.

    Rows are hash-partitioned into batches, which balances batch sizes but does not guarantee order.
    """
    spark = df.sparkSession
    bucketed = df.withColumn("arrival", F.pmod(F.xxhash64(*df.columns), F.lit(batches)))
    bucketed.write.partitionBy("arrival").parquet(folder)
    files = spark.read.schema(df.schema).parquet(folder).inputFiles()
    return watch_folder(spark, folder, df.schema, ceil(len(files) / batches))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
