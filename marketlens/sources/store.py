"""Versioned table sets: write a whole set, then publish it in one step.

A :class:`TableStore` keeps named sets of tables (``landed``, ``warehouse``,
``checks``) under one root folder, which should be a folder every executor
can reach (the session's ``spark.checkpoint.dir`` by default). Each run
writes its tables under ``<root>/<set>/runs/<run id>/<table>`` and, only when
every write has succeeded, publishes itself by writing a one-row marker under
``<root>/<set>/published/run=<run id>``. Markers and tables are written
through Spark's output committer, so a run that fails or is stopped part way
leaves no marker and readers keep seeing the previously published run. A
rerun writes and publishes a complete new set; no reader ever sees tables of
two runs mixed. Earlier runs stay on disk until an operator prunes them.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_FOLDER = "marketlens"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and stored tables.

    This is ``spark.checkpoint.dir`` or a checkpoint folder set on the context.
    A local session without one gets a temporary folder; on a cluster that
    would not be shared, so a missing setting fails.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
    return spark.sparkContext.getCheckpointDir()


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_once(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame that several steps use to the shared folder and read it back."""
    path = os.path.join(default_root(frame.sparkSession), "steps", f"{name}-{new_run_id()}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def default_root(spark: SparkSession) -> str:
    """Where stored table sets live unless a job is given another root."""
    return os.path.join(shared_dir(spark), STORE_FOLDER)


def new_run_id() -> str:
    """A run id that sorts by start time: UTC timestamp plus a random suffix."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class NothingPublished(LookupError):
    """A table set has no published run yet."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _set_dir(self, table_set: str) -> str:
        return os.path.join(self.root, table_set)

    def run_path(self, table_set: str, run_id: str, table: str) -> str:
        return os.path.join(self._set_dir(table_set), "runs", run_id, table)

    def write(self, table_set: str, run_id: str, table: str, frame: DataFrame, *,
              fmt: str = "parquet") -> DataFrame:
        """Write one table of an unpublished run and return it read back from storage.

        Reading back cuts the lineage: later steps of the same run start from
        the stored files instead of recomputing the plan that produced them.
        """
        path = self.run_path(table_set, run_id, table)
        frame.write.mode("overwrite").format(fmt).save(path)
        return self.spark.read.format(fmt).load(path)

    def write_set(self, table_set: str, frames: Mapping[str, DataFrame], *,
                  fmt: str = "parquet") -> str:
        """Write every frame of a set, then publish the run; returns the run id.

        Any failing write raises before the marker is written, leaving the
        previously published run current.
        """
        run_id = new_run_id()
        for table, frame in frames.items():
            self.write(table_set, run_id, table, frame, fmt=fmt)
        self.publish(table_set, run_id, list(frames), fmt)
        return run_id

    def publish(self, table_set: str, run_id: str, tables: list[str], fmt: str) -> None:
        marker = self.spark.createDataFrame(
            [(run_id, ",".join(tables), fmt)], "run_id string, tables string, format string"
        )
        path = os.path.join(self._set_dir(table_set), "published", f"run={run_id}")
        marker.coalesce(1).write.mode("overwrite").parquet(path)

    def current_run(self, table_set: str) -> tuple[str, list[str], str]:
        """(run id, tables, format) of the latest published run of a set."""
        path = os.path.join(self._set_dir(table_set), "published")
        markers = read_if_there(self.spark, path)
        if markers is None:
            raise NothingPublished(table_set)
        latest = markers.orderBy(F.col("run_id").desc()).limit(1).collect()
        if not latest:
            raise NothingPublished(table_set)
        row = latest[0]
        return row["run_id"], row["tables"].split(","), row["format"]

    def read(self, table_set: str, table: str) -> DataFrame:
        """One table of the latest published run of a set."""
        run_id, tables, fmt = self.current_run(table_set)
        if table not in tables:
            raise KeyError(f"{table} is not part of {table_set} run {run_id}")
        return self.spark.read.format(fmt).load(self.run_path(table_set, run_id, table))

    def read_set(self, table_set: str) -> dict[str, DataFrame]:
        """Every table of the latest published run, all from that one run."""
        run_id, tables, fmt = self.current_run(table_set)
        return {t: self.spark.read.format(fmt).load(self.run_path(table_set, run_id, t))
                for t in tables}
