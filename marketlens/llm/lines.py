"""Drop lines that many documents share, such as menus, licence headers and cookie notices.

Lines are normalised, exploded and counted by hash: how many documents hold
each. Lines over the threshold go everywhere, and each document is put together
again from the positions that are left. A hash is 128 bits wide, so that rare
lines don't fall together with frequent ones however large the corpus is.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLANK = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What makes two lines the same: no ASCII white space at the ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(_BLANK))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _hashes(line: Column, min_chars: int) -> Column:
    """Two 64-bit hashes of a line's key; null for lines too short to be dropped."""
    def hashed(key: Column) -> Column:
        return F.when(F.char_length(key) >= min_chars,
                      F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))

    return F.get(F.transform(F.array(line_key(line)), hashed), F.lit(0))


def without_common_lines(docs: DataFrame, *, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, text)`` per row of ``docs(doc_id, text)``, without its frequent lines.

    A line is frequent if at least ``min_documents`` rows hold its key, and the
    key has ``min_chars`` code points or more. Each row counts as a document of
    its own, also if its id is null or repeated. A null or empty text is one
    empty line. A text whose lines all go becomes empty.

    Three passes over the texts: one counts lines, combining them before the
    shuffle; one finds the positions of frequent lines; the last drops them.
    One line may fill a third of the corpus: it is combined while counting, and
    the join that looks it up is dealt out anew by adaptive execution.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    split = docs.select("doc_id", F.xxhash64("text").alias("content"), lines.alias("lines"))

    held = split.select(F.explode(F.array_distinct(
        F.transform("lines", lambda line: _hashes(line, min_chars)))).alias("line"))
    frequent = (held.where("line IS NOT NULL").groupBy("line.a", "line.b").agg(F.count(F.lit(1)).alias("documents"))
                .where(F.col("documents") >= min_documents).select("a", "b"))

    placed = (split.select("doc_id", "content", F.posexplode("lines").alias("place", "line"))
              .select("doc_id", "content", "place", _hashes(F.col("line"), min_chars).alias("line"))
              .where("line IS NOT NULL").select("doc_id", "content", "place", "line.a", "line.b"))
    dropped = (placed.join(frequent, ["a", "b"]).groupBy("doc_id", "content")
               .agg(F.collect_set("place").alias("dropped")))

    whole = split.alias("d").join(
        dropped.alias("f").hint("merge"),
        F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.content") == F.col("f.content")), "left")
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    return whole.select(
        "d.doc_id", F.size("lines").cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped"),
        F.array_join(F.transform(kept, lambda place: F.get("lines", place)), "\n").alias("text"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a digest of what is left."""
    rest = without_common_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
