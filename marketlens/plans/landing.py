"""Landing the raw extracts from CSV files.

In these files NULL is an unquoted empty field and empty text a quoted one.
Spark reads a file whose texts hold line breaks in one task, so large extracts
should arrive as folders of several files.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.raw import RAW_TABLES, read_raw_csv
from marketlens.sources.store import NothingPublished, TableStore, default_root


def csv_path(csv_dir: str, name: str) -> str:
    return os.path.join(csv_dir, f"{name}.csv")


def landed_table(spark: SparkSession, csv_dir: str, name: str, root: str | None = None) -> DataFrame:
    """One landed raw table, or its CSV file as long as nothing is landed."""
    try:
        return TableStore(spark, root or default_root(spark)).read("landed", name)
    except NothingPublished:
        return read_raw_csv(spark, csv_path(csv_dir, name), name)


def text_profile(frame: DataFrame, name: str) -> DataFrame:
    """Rows, NULLs, empty texts and characters of each column of one all-text table."""
    columns = [F.struct(
        F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(column).isNull()).alias("null_count"), F.count_if(F.length(column) == 0).alias("empty_count"),
        F.coalesce(F.sum(F.length(column)), F.lit(0)).cast("long").alias("char_count")) for column in frame.columns]
    return frame.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))


def land_csv(spark: SparkSession, csv_dir: str, root: str | None = None) -> DataFrame:
    """Land all raw tables from ``<csv_dir>/<table>.csv`` and profile what was landed.

    A missing file or a wrong header fails the run before anything is
    published, so the tables landed before stay in use.
    """
    store = TableStore(spark, root or default_root(spark))
    run_id = store.write_set("landed", {name: read_raw_csv(spark, csv_path(csv_dir, name), name) for name in RAW_TABLES})
    return reduce(DataFrame.unionByName, [
        text_profile(spark.read.parquet(store.run_path("landed", run_id, name)), name) for name in RAW_TABLES])
