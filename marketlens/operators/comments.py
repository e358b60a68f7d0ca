"""What review comments say: words and two-word phrases beside scores and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import attach_scalars, count_where, plain_ratio
from marketlens.operators.rollups import review_rank_key

WORD = r"[\p{L}\p{M}]+"


def review_terms(facts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Comments, one-star comments and late orders per word and pair of neighbouring words.

    The comment of an order is the message of its latest review. Each term
    counts once per comment; lift compares its one-star share with that of all comments.
    """
    latest = reviews.groupBy("order_id").agg(
        F.min_by(F.struct("review_comment_message", "review_score"), review_rank_key()).alias("latest"))
    comments = facts.select("order_id", "is_late").join(latest, "order_id").select(
        "is_late", F.col("latest.review_comment_message").alias("message"),
        (F.col("latest.review_score") == 1).alias("one_star")).where("message IS NOT NULL")
    words = F.regexp_extract_all(F.lower("message"), F.lit(WORD), F.lit(0))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
                       lambda word, following: F.concat(word, F.lit(" "), following))
    terms = comments.withColumn("words", words).select(
        "is_late", "one_star", F.explode(F.array_distinct(F.array_compact(F.concat("words", pairs)))).alias("term"))
    counted = terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("comments"), count_where(F.col("one_star")).alias("one_star_comments"),
        count_where(F.col("is_late")).alias("late_comments"))
    overall = comments.agg(plain_ratio(count_where(F.col("one_star")), F.count(F.lit(1))).alias("share"))
    rate = plain_ratio("one_star_comments", "comments")
    return attach_scalars(counted, overall).select(
        "term", "comments", "one_star_comments", rate.alias("one_star_rate"),
        plain_ratio(rate, "share").alias("one_star_lift"), "late_comments")
