"""Stored intermediate tables in the session's shared checkpoint folder.

Operators that need a result twice, or that iterate, write it as Parquet and
read it back. That cuts the lineage, survives lost executors (the files are in
the shared folder, not on one machine) and lets Spark plan from real sizes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.store import shared_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """One run's folder of intermediate tables.

    The folder stays until the caller's result has been consumed, because
    results read from it lazily; tables that only an iteration needed are
    removed with :meth:`drop`.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_dir(spark).rstrip('/')}/marketlens-llm/{job}-{uuid.uuid4().hex}"

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` and return it read back; its shuffle files go once it is written."""
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(_SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            frame.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this run wrote with :meth:`keep`."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
