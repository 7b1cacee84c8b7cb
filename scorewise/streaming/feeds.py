"""Streaming sources for landed files.

``json_report_stream``, ``json_account_stream`` and ``landing_listing_stream``
watch the landing trees and give rows shaped like the stored tables, so the
streaming jobs share every expression with the batch analyses.
``table_stream`` reads a folder that receives Parquet files of rows already
in that shape (for example a compacted copy of the trees).

``max_files_per_trigger`` and, for ``table_stream``, ``max_bytes_per_trigger``
bound each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from scorewise.functions.times import utc_wall_clock
from scorewise.sources.documents import parse_accounts, parse_reports
from scorewise.sources.json_tree import below_root, text_lines


# Columns of Spark's binaryFile source; a streaming source needs them up front.
_BINARY_FILE = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)


def _stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", max_files) if max_files else spark.readStream


def json_report_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parse_reports(text_lines(_stream_reader(spark, max_files_per_trigger), root, "reports"))


def json_account_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parse_accounts(text_lines(_stream_reader(spark, max_files_per_trigger), root, "accounts").drop("file_modified_at"))


def landing_listing_stream(
    spark: SparkSession, root: str, tree_name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Listing rows (path, size_bytes, modified_at) of files landing under ``root``."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(root)
    return df.select(
        below_root(F.col("path"), root, tree_name).alias("path"),
        F.col("length").alias("size_bytes"),
        utc_wall_clock(F.col("modificationTime")).alias("modified_at"),
    )


def table_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of Parquet files arriving in the folders matched by ``path``.

    Spark takes one of the two bounds, not both; without one, a batch takes all files that have arrived.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)
