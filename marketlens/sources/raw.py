"""Raw marketplace extracts: declared all-text schemas and readers.

Every raw column is a nullable string, exactly as the landing jobs receive the
files: times, money, integers and coordinates stay text until staging casts
them. Column names keep the source spellings (``product_name_lenght``).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared columns of each raw extract, in file order.
RAW_COLUMNS: dict[str, list[str]] = {
    "shop_orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "order_customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ],
    "order_items": [
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ],
    "order_payments": [
        "order_id", "payment_sequential", "payment_type",
        "payment_installments", "payment_value",
    ],
    "order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ],
    "products": [
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "geolocation": [
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state",
    ],
    "category_translation": ["product_category_name", "product_category_name_english"],
    "category_patch": ["product_category_name", "product_category_name_english"],
    "state_region": ["state", "state_name", "region"],
}

RAW_TABLES: list[str] = list(RAW_COLUMNS)


class SchemaMismatch(ValueError):
    """A raw file's columns differ from the declared all-text schema."""


def raw_schema(name: str) -> T.StructType:
    """The declared all-text schema of one raw extract."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[name]])


def table_path(data_dir: str, name: str) -> str:
    """Location of one extract under a directory of Parquet files."""
    return os.path.join(data_dir, f"{name}.parquet")


def schema_problems(name: str, schema: T.StructType) -> list[str]:
    """Differences between a file's schema and the declaration, as messages."""
    declared = RAW_COLUMNS[name]
    found = [f.name for f in schema.fields]
    problems = []
    if found != declared:
        missing = [c for c in declared if c not in found]
        extra = [c for c in found if c not in declared]
        if missing:
            problems.append(f"{name}: missing columns {missing}")
        if extra:
            problems.append(f"{name}: unexpected columns {extra}")
        if not missing and not extra:
            problems.append(f"{name}: columns out of order {found}")
    for f in schema.fields:
        if f.name in declared and not isinstance(f.dataType, T.StringType):
            problems.append(f"{name}.{f.name}: type {f.dataType.simpleString()} is not text")
    return problems


def schema_report(spark: SparkSession, found: Mapping[str, T.StructType]) -> DataFrame:
    """Every table's columns beside the declared ones, one row per position that either side has."""
    rows = []
    for name, declared in RAW_COLUMNS.items():
        fields = [(f.name, f.dataType.simpleString()) for f in found.get(name, ())]
        for place in range(max(len(declared), len(fields))):
            expected = declared[place] if place < len(declared) else None
            own, kind = fields[place] if place < len(fields) else (None, None)
            rows.append((name, place + 1, expected, own, kind, expected == own and kind == "string"))
    return spark.createDataFrame(rows, "table_name string, position int, expected_column string, found_column string, "
                                       "found_type string, matches boolean")


def read_raw(spark: SparkSession, data_dir: str, name: str, *, check: bool = True) -> DataFrame:
    """Read one raw extract from ``data_dir`` with its declared text schema.

    With ``check`` the file footer's schema is compared with the declaration
    first (a metadata read, no data scan) and any difference raises
    :class:`SchemaMismatch`. The scan then uses the declared schema, so column
    pruning and filter pushdown reach the Parquet reader.
    """
    path = table_path(data_dir, name)
    if check:
        found = spark.read.parquet(path).schema
        problems = schema_problems(name, found)
        if problems:
            raise SchemaMismatch("; ".join(problems))
    return spark.read.schema(raw_schema(name)).parquet(path)


class RawTables:
    """Lazy access to the raw extracts of one data directory.

    Each table is read once per instance; reads are lazy DataFrames, so a
    question only scans the tables and columns it uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str, *, check: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.check = check
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_raw(self.spark, self.data_dir, name, check=self.check)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_COLUMNS:
            return self[name]
        raise AttributeError(name)


# CSV reader options for raw extracts: header row, RFC 4180 quoting with doubled
# quotes, quoted newlines (review texts hold CRLF and blank lines), no trimming,
# and a failure on any row that does not fit the declared columns.
RAW_CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false", "mode": "FAILFAST", "emptyValue": "",
}


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw extract from UTF-8 CSV with its declared all-text schema.

    With ``enforceSchema`` off, Spark checks the header of every file against
    the declared column names; a malformed row fails the read. An unquoted
    empty field is NULL, a quoted one empty text. Spark tells them apart by a
    marker that stands for NULL; a random one can't be a value of the file.
    """
    return spark.read.schema(raw_schema(name)).options(**RAW_CSV_OPTIONS, nullValue=uuid.uuid4().hex).csv(path)


def register_views(spark: SparkSession, frames: dict[str, DataFrame]) -> None:
    """Expose frames as temporary views so ad hoc SQL can run over them.

    Parameters are passed with ``spark.sql(query, args={...})`` and named
    ``:name`` in the query text.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
