"""Exact global rankings, run in parallel: ranking metrics and the stratified split.

A window ordered over a whole table (or over one label) runs in a single task.
Instead, rows are first split into ordered buckets, each bucket is ranked in
its own task, and a small table of per-bucket offsets (one row per bucket, a
proven bound) turns local positions into exact global ones.

* Scores: rows are grouped by score first (ties are one step, and a score shared
  by a third of all rows becomes one row), then bucketed by approximate
  quantiles of the distinct scores.
* Split: rows are bucketed by the leading hex digits of their seeded MD5 key,
  which is uniform by construction.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ChurnConfig
from ..sources.store import own_copy

# Distinct scores that one task ranks.
SCORES_PER_BUCKET = 200_000


def _bucket_by_quantiles(df: DataFrame, col: str, buckets: int) -> DataFrame:
    """Add ``bucket``: the ascending quantile bucket of ``col`` (equal values share one)."""
    if buckets == 1:
        return df.withColumn("bucket", F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted({c for c in df.approxQuantile(col, probs, 1.0 / (4 * buckets)) if c is not None and not math.isnan(c)})
    splits = [-math.inf, *cuts, math.inf]
    if len(splits) < 3:
        return df.withColumn("bucket", F.lit(0))
    return (
        Bucketizer(splits=splits, inputCol=col, outputCol="bucket", handleInvalid="keep")
        .transform(df)
        .withColumn("bucket", F.col("bucket").cast("int"))
    )


def score_steps(scored: DataFrame, buckets: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct score, descending: rows and positives at the score and
    at or above it (``n``, ``pos``, ``cum_n``, ``cum_pos``).

    ``scored`` carries ``score`` (non-null) and ``churned`` (0/1). With ``by``, every
    value of those columns is a ranking of its own, all computed in one job.
    """
    by_score = scored.groupBy(*by, "score").agg(F.count(F.lit(1)).alias("n"), F.sum("churned").cast("bigint").alias("pos"))
    # Counted, cut into ranges and ranked: three uses of the reduced table.
    by_score = own_copy(by_score)
    bucketed = _bucket_by_quantiles(by_score, "score", buckets or by_score.count() // SCORES_PER_BUCKET + 1)
    # Per-bucket totals: a row for each ``SCORES_PER_BUCKET`` distinct scores.
    totals = bucketed.groupBy(*by, "bucket").agg(F.sum("n").alias("bn"), F.sum("pos").alias("bpos"))
    above = Window.partitionBy(*by).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "bucket",
        F.coalesce(F.sum("bn").over(above), F.lit(0)).alias("off_n"),
        F.coalesce(F.sum("bpos").over(above), F.lit(0)).alias("off_pos"),
    )
    local = Window.partitionBy(*by, "bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    return bucketed.join(offsets, [*by, "bucket"]).select(
        *by,
        "score",
        "n",
        "pos",
        (F.col("off_n") + F.sum("n").over(local)).cast("bigint").alias("cum_n"),
        (F.col("off_pos") + F.sum("pos").over(local)).cast("bigint").alias("cum_pos"),
    )


def metrics_by(scored: DataFrame, share: float, *by: str) -> DataFrame:
    """Average precision and top-share metrics of many rankings at once, one row for each value of ``by``."""
    steps = score_steps(scored, by=by)
    totals = steps.groupBy(*by).agg(
        F.sum("n").alias("rows"),
        F.sum("pos").alias("positives"),
        F.sum(F.col("pos") * F.col("cum_pos") / F.col("cum_n")).alias("weighted"),
    )
    top_k = F.greatest(F.floor(F.col("rows") * F.lit(share)), F.lit(1))
    cut = steps.join(totals, list(by)).filter(F.col("cum_n") >= top_k).groupBy(*by).agg(F.max(F.struct("score", "cum_n", "cum_pos")).alias("c"))
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return totals.join(cut, list(by)).select(
        *by,
        "rows",
        "positives",
        ratio("weighted", "positives").alias("average_precision"),
        ratio("c.cum_pos", "c.cum_n").alias("precision_at_top_share"),
        ratio("c.cum_pos", "positives").alias("recall_at_top_share"),
    )


def average_precision(scored: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row: ``rows``, ``positives`` and step-wise average precision (ties are one step)."""
    steps = score_steps(scored, buckets)
    return steps.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.sum(F.col("pos") * F.col("cum_pos") / F.col("cum_n")).alias("weighted"),
    ).select(
        "rows",
        "positives",
        F.coalesce(F.try_divide(F.col("weighted"), F.col("positives")), F.lit(0.0)).alias("pr_auc"),
    )


def top_share_metrics(scored: DataFrame, share: float, buckets: int | None = None) -> DataFrame:
    """One row: ``top_k`` = max(floor(share n), 1), the cutoff score (the top_k-th
    highest counting repeats), rows flagged at or above it (ties included), and
    precision and recall of the flagged rows."""
    steps = score_steps(scored, buckets)
    totals = scored.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("churned"), F.lit(0)).alias("pos"))
    k = totals.select(F.greatest(F.floor(F.col("n") * F.lit(share)), F.lit(1)).cast("bigint")).scalar()
    all_pos = totals.select("pos").scalar()
    cut = steps.filter(F.col("cum_n") >= k).agg(F.max(F.struct("score", "cum_n", "cum_pos")).alias("c"))
    flagged = F.coalesce(F.col("c.cum_n"), F.lit(0)).cast("bigint")
    flagged_pos = F.coalesce(F.col("c.cum_pos"), F.lit(0))
    return cut.select(
        k.alias("top_k"),
        F.col("c.score").alias("cutoff"),
        flagged.alias("flagged"),
        F.coalesce(F.try_divide(flagged_pos.cast("double"), flagged), F.lit(0.0)).alias("precision_at_top_share"),
        F.coalesce(F.try_divide(flagged_pos.cast("double"), all_pos), F.lit(0.0)).alias("recall_at_top_share"),
    )


def class_quotas(counts: dict[int, int], holdout_share: float) -> dict[int, int]:
    """Holdout rows per class: floor of the proportional share of ceil(share n),
    remaining slots to the largest fractional parts (ties to the larger class)."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    h = math.ceil(holdout_share * n)
    exact = {c: h * nc / n for c, nc in counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = h - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), -counts[c], c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(training: DataFrame, config: ChurnConfig) -> DataFrame:
    """``member_id``, ``churned`` and ``holdout``: exact per-class holdout quotas,
    rows ranked within their class by the hex MD5 of '<seed>:<member_id>'.

    Class sizes are two numbers read on the driver; ranking is bucketed by the
    key's leading hex digits so no task holds a whole class.
    """
    counts = {int(r[0]): int(r[1]) for r in training.groupBy("churned").count().collect()}
    quotas = class_quotas(counts, config.holdout_share)
    digits = max(1, min(6, round(math.log(max(config.rank_buckets, 16), 16))))
    keyed = training.select(
        "member_id",
        "churned",
        F.md5(F.concat(F.lit(f"{config.seed}:"), F.col("member_id"))).alias("h"),
    ).withColumn("bucket", F.conv(F.substring("h", 1, digits), 16, 10).cast("int"))
    # One row per (class, bucket): at most 2 x 16^digits rows.
    sizes = keyed.groupBy("churned", "bucket").agg(F.count(F.lit(1)).alias("bn"))
    before = Window.partitionBy("churned").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("churned", "bucket", F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("off"))
    quota_col = F.lit(0)
    for cls, q in quotas.items():
        quota_col = F.when(F.col("churned") == cls, F.lit(q)).otherwise(quota_col)
    local = Window.partitionBy("churned", "bucket").orderBy("h", "member_id")
    return keyed.join(F.broadcast(offsets), ["churned", "bucket"]).select(
        "member_id",
        "churned",
        ((F.col("off") + F.row_number().over(local)) <= quota_col).alias("holdout"),
    )
