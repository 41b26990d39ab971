"""Jobs that rank scores against labels: average precision, top-share metrics,
the stratified holdout split and the run record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXPORT_CONFIG, ChurnConfig
from ..operators import labels as label_ops
from ..operators import ranking as ops
from ..sources.store import SnapshotStore
from .common import scores, snapshot
from .sql_common import SCORES_CTE, SNAPSHOT_CTES, TRAINING_CTE, with_ctes

RUN_KIND = "model_run"

_SCORED = with_ctes(*SNAPSHOT_CTES, TRAINING_CTE, SCORES_CTE, """
scored AS (SELECT t.member_id, s.score, t.churned FROM training t JOIN chosen_scores s USING (member_id)),
steps AS (SELECT score, count(*) AS n, sum(churned) AS pos FROM scored GROUP BY score),
cum AS (
  SELECT score, n, pos, sum(n) OVER (ORDER BY score DESC) AS cum_n, sum(pos) OVER (ORDER BY score DESC) AS cum_pos FROM steps
),
tot AS (SELECT count(*) AS n, coalesce(sum(churned), 0) AS p FROM scored),
kk AS (SELECT greatest(floor(n * 0.2), 1) AS k FROM tot),
cut AS (SELECT max(score) AS cutoff FROM cum, kk WHERE cum_n >= kk.k)""")


def scored_training(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Labelled rows that have a chosen risk score: ``member_id``, ``score``, ``churned``."""
    training = snapshot(spark, data_dir, config).training()
    return training.join(scores(spark, data_dir), "member_id").select("member_id", "score", "churned")


def average_precision(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return ops.average_precision(scored_training(spark, data_dir, config))


AVERAGE_PRECISION_SQL = _SCORED + """
SELECT CAST((SELECT n FROM tot) AS BIGINT) AS rows, CAST((SELECT p FROM tot) AS BIGINT) AS positives,
  coalesce(sum(pos * cum_pos / cum_n) / nullif(sum(pos), 0), 0.0) AS pr_auc FROM cum"""


def top_share_metrics(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return ops.top_share_metrics(scored_training(spark, data_dir, config), config.top_share)


TOP_SHARE_METRICS_SQL = _SCORED + """
SELECT CAST(kk.k AS BIGINT) AS top_k, cut.cutoff, CAST(coalesce(c.cum_n, 0) AS BIGINT) AS flagged,
  coalesce(c.cum_pos / nullif(c.cum_n, 0), 0.0) AS precision_at_top_share,
  coalesce(c.cum_pos / nullif(tot.p, 0), 0.0) AS recall_at_top_share
FROM kk, tot, cut LEFT JOIN cum c ON c.score = cut.cutoff"""


def stratified_split(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    return ops.stratified_split(snapshot(spark, data_dir, config).training(), config)


_SPLIT = with_ctes(*SNAPSHOT_CTES, TRAINING_CTE, SCORES_CTE, """
cls AS (SELECT churned, count(*) AS nc FROM training GROUP BY churned),
tot AS (SELECT sum(nc) AS n, ceil(0.25 * sum(nc)) AS h FROM cls),
ex AS (SELECT churned, nc, h * nc / n AS e, floor(h * nc / n) AS fl FROM cls, tot),
rem AS (SELECT max(tot.h) - sum(fl) AS slots FROM ex, tot),
ord AS (SELECT churned, fl, row_number() OVER (ORDER BY e - fl DESC, nc DESC, churned) AS o FROM ex),
quota AS (SELECT churned, fl + CASE WHEN o <= (SELECT slots FROM rem) THEN 1 ELSE 0 END AS q FROM ord),
ranked AS (
  SELECT member_id, churned, row_number() OVER (PARTITION BY churned ORDER BY md5('42:' || member_id), member_id) AS r
  FROM training
),
split AS (SELECT member_id, churned, r <= q AS holdout FROM ranked JOIN quota USING (churned))""")

STRATIFIED_SPLIT_SQL = _SPLIT + "\nSELECT member_id, churned, holdout FROM split"


def run_record(training: DataFrame, holdout_scored: DataFrame, config: ChurnConfig, trained_on: str) -> DataFrame:
    """One run record: counts and rate over all labelled rows, ranking metrics over
    the scored holdout rows. Single-row frames are combined by scalar subqueries."""
    rate = label_ops.positive_rate(training)
    ap = ops.average_precision(holdout_scored)
    top = ops.top_share_metrics(holdout_scored, config.top_share)
    return rate.select(
        F.lit(config.model_type).alias("model_type"),
        F.lit(trained_on).alias("trained_on"),
        F.col("training_rows").alias("n_samples"),
        "positive_rate",
        ap.select("pr_auc").scalar().alias("pr_auc"),
        top.select("precision_at_top_share").scalar().alias("precision_at_top_share"),
        top.select("recall_at_top_share").scalar().alias("recall_at_top_share"),
    )


def model_run_summary(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Run record with the published risk scores standing in for model scores,
    written as JSON under the snapshot date."""
    snap = snapshot(spark, data_dir, config)
    training = snap.training()
    split = ops.stratified_split(training, config)
    holdout = split.filter("holdout").join(scores(spark, data_dir), "member_id").select("member_id", "score", "churned")
    record = run_record(training, holdout, config, snap.as_of.strftime("%Y-%m-%d"))
    store = SnapshotStore.for_source(spark, data_dir)
    return store.publish(RUN_KIND, record, snap.as_of, fmt="json")


MODEL_RUN_SUMMARY_SQL = _SPLIT + """,
hscored AS (SELECT s.member_id, c.score, s.churned FROM split s JOIN chosen_scores c USING (member_id) WHERE s.holdout),
steps AS (SELECT score, count(*) AS n, sum(churned) AS pos FROM hscored GROUP BY score),
cum AS (
  SELECT score, n, pos, sum(n) OVER (ORDER BY score DESC) AS cum_n, sum(pos) OVER (ORDER BY score DESC) AS cum_pos FROM steps
),
htot AS (SELECT count(*) AS n, coalesce(sum(churned), 0) AS p FROM hscored),
kk AS (SELECT greatest(floor(n * 0.2), 1) AS k FROM htot),
cut AS (SELECT max(score) AS cutoff FROM cum, kk WHERE cum_n >= kk.k),
top AS (
  SELECT coalesce(c.cum_pos / nullif(c.cum_n, 0), 0.0) AS prec, coalesce(c.cum_pos / nullif(htot.p, 0), 0.0) AS rec
  FROM kk, htot, cut LEFT JOIN cum c ON c.score = cut.cutoff
)
SELECT 'HistGradientBoosting' AS model_type, '2024-09-28' AS trained_on,
  CAST((SELECT count(*) FROM training) AS BIGINT) AS n_samples,
  coalesce((SELECT avg(churned) FROM training), 0.0) AS positive_rate,
  (SELECT coalesce(sum(pos * cum_pos / cum_n) / nullif(sum(pos), 0), 0.0) FROM cum) AS pr_auc,
  (SELECT prec FROM top) AS precision_at_top_share, (SELECT rec FROM top) AS recall_at_top_share"""
