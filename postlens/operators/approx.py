"""Approximate analytics with bounded error.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) with a relative
standard deviation well inside the allowed error; quantiles use Spark's
Greenwald-Khanna summary (``percentile_approx``), which returns values taken
from the data. Both merge per-task sketches, so the work is spread over the
cluster and no group is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as T

# log2 of the sketch's buckets: exact for small groups, and a standard error of
# about 0.7% for large ones, far within a 5% bound.
SKETCH_BITS = 14
# percentile_approx accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
LAG_QUANTILES = (0.5, 0.9, 0.99)
TOP_TAGS = 100
# A returned tag's count is exact here; tags under this share of all uses are
# never returned, and every tag over the report share is.
MIN_TAG_SHARE = 0.001


def distinct_authors_by_topic(landed: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``(search, n_authors_est)``: estimated distinct non-NULL authors per topic."""
    return landed.groupBy("search").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user.id"), F.lit(sketch_bits))).cast("double").alias("n_authors_est"))


def top_hashtags(tag_counts: DataFrame, k: int = TOP_TAGS, min_share: float = MIN_TAG_SHARE) -> DataFrame:
    """``(tag, n_uses_est)``: the ``k`` most used tags among those holding at least
    ``min_share`` of all uses.

    ``tag_counts`` are exact per-tag counts, themselves a distributed partial
    aggregate; the total comes from a scalar subquery, and the top ``k`` from a
    per-task top-k merge, so no step gathers more than ``k`` rows per task.
    """
    total = tag_counts.select(F.sum("n_uses")).scalar()
    return (tag_counts.where(F.col("n_uses") >= F.lit(min_share) * total)
            .orderBy(F.col("n_uses").desc(), F.col("tag")).limit(k)
            .select("tag", F.col("n_uses").alias("n_uses_est")))


def lag_quantiles(lags: DataFrame, quantiles=LAG_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(q, lag_seconds)`` per quantile of ``lag_seconds``; NULL with no values."""
    values = lags.where(F.col("lag_seconds").isNotNull()).agg(
        F.percentile_approx("lag_seconds", list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    pairs = F.transform(qs, lambda q, i: F.struct(q.alias("q"), F.try_element_at("v", i + 1).alias("lag_seconds")))
    return values.select(F.inline(pairs)).select("q", F.col("lag_seconds").cast("bigint"))


def distinct_terms_by_day(cleaned: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``(day, n_terms_est)``: estimated distinct non-empty words of cleaned text per UTC day."""
    words = (cleaned.select(T.utc_date("timestamp").alias("day"), F.explode(F.split("full_text", " ", -1)).alias("w"))
             .where(F.col("w") != ""))
    return words.groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("w", F.lit(sketch_bits))).cast("double").alias("n_terms_est"))
