"""Change feeds read as Structured Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import FEED_SCHEMAS
from starmart.session import table_path


def _stream_path(spark: SparkSession, root: str, name: str) -> str:
    """A path the file stream source accepts.

    A feed is either a folder of Parquet files (new files are new batches) or
    a single file.  The file source only lists folders, so a single file is
    named through a glob that matches exactly that file.
    """
    path = table_path(root, name)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def feed_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """One change feed as a stream with its declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, root, name))
