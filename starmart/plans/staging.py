"""Staging: materialize intermediate tables in the shared folder.

Staged tables cut lineage (a lost executor recomputes from the staged files,
not from the sources), let checks and writes read the same rows, and keep a
copy of new contents while a table they were computed from is overwritten.
The staging folder is made fresh for each run and removed when the run ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import scratch_path


class Stage:
    def __init__(self, spark: SparkSession, label: str, keep: bool = False, compression: str | None = None):
        self.spark = spark
        self.root = scratch_path(spark, f"stage-{label}")
        self.keep = keep
        self.options = {"compression": compression} if compression else {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def put(self, name: str, df: DataFrame) -> DataFrame:
        path = self.path(name)
        df.write.mode("errorifexists").options(**self.options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Stage":
        return self

    def __exit__(self, *exc) -> None:
        if self.keep:
            return
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if fs.exists(p):
            fs.delete(p, True)
