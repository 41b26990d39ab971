"""Model checks: probabilities in range, scores stable after save and load,
importances over seven columns, ranking above the base rate."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from landed import data_dir
from stayline.config import EXPORT_CONFIG
from stayline.operators import model as ops
from stayline.operators.ranking import average_precision
from stayline.plans import model


@pytest.fixture(scope="module")
def config():
    return EXPORT_CONFIG.with_(gbt_rounds=15)


def test_train_score_and_reload(spark, fresh_store, config, scratch):
    d = data_dir("sf0.01")
    record = model.train_gradient_boosted_model(spark, d, config).first()
    assert record.model_type == "HistGradientBoosting" and record.trained_on == "2024-09-28"
    for v in (record.pr_auc, record.precision_at_top_share, record.recall_at_top_share):
        assert 0.0 <= v <= 1.0
    assert record.pr_auc > record.positive_rate
    scores = model.score_members(spark, d, config)
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    holdout = scores.filter("holdout").join(model._split_rows(model.snapshot(spark, d, config).training(), config).select("member_id", "churned"), "member_id")
    assert average_precision(holdout.select("score", "churned")).first().pr_auc > holdout.agg(F.avg("churned")).first()[0]
    weights = model.feature_importance(spark, d, config).collect()
    assert len(weights) == 7 and all(w.importance >= 0 for w in weights)
    assert sum(w.importance for w in weights) == pytest.approx(1.0, abs=1e-6)
    path = f"{scratch}/reloaded-model"
    fitted, _ = model.fitted_model(spark, d, config)
    fitted.write().overwrite().save(path)
    rows = model._split_rows(model.snapshot(spark, d, config).training(), config)
    a = ops.churn_probability(fitted, rows).select("member_id", "score")
    b = ops.churn_probability(PipelineModel.load(path), rows).select("member_id", F.col("score").alias("again"))
    assert a.join(b, "member_id").filter(F.col("score") != F.col("again")).count() == 0


def test_encoding_and_scaling(spark, config):
    d = data_dir("sf0.01")
    z = model.standardize_numeric(spark, d, config).filter(~F.col("holdout"))
    means = z.agg(*[F.avg(f"z_{c}") for c in config.numeric_inputs]).first()
    assert all(abs(m) < 1e-9 for m in means)
    onehot = model.one_hot_encode(spark, d, config)
    sums = onehot.select(F.aggregate("tenure_bucket_onehot", F.lit(0.0), lambda a, x: a + x).alias("t")).distinct().collect()
    assert {r.t for r in sums} <= {0.0, 1.0}
    training = model.snapshot(spark, d, config).training()
    bands = training.select("tenure_bucket").distinct().count()
    assert onehot.select(F.size("tenure_bucket_onehot")).distinct().collect()[0][0] == bands


def test_boosting_runs_in_few_tasks(spark):
    rows = spark.range(100)
    tasks = {count: model.few_tasks(rows, count).rdd.getNumPartitions() for count in (100, 450_000, 5_000_000, 27_000_000)}
    assert tasks == {100: 1, 450_000: 9, 5_000_000: 24, 27_000_000: 54}


def test_boosting_keeps_no_node_ids(spark, config):
    """Rows find their place in a shallow tree faster than stored places are read; the trees are the same."""
    number = lambda step: (F.col("id") * step % 97).cast("bigint")
    rows = spark.range(2000).select(
        *[number(step).alias(c) for step, c in enumerate(config.numeric_inputs, 3)],
        *[(F.col("id") % 3).cast("string").alias(c) for c in config.categorical_inputs],
        ((number(3) + number(5)) % 7 < 3).cast("bigint").alias("churned"),
    ).coalesce(1)
    found = ops.churn_pipeline(rows, config, maxIter=3)
    assert not found.getStages()[-1].getCacheNodeIds()
    stored = ops.churn_pipeline(rows, config, maxIter=3, cacheNodeIds=True)
    trees = [pipeline.fit(rows).stages[-1].toDebugString.split("\n", 1)[1] for pipeline in (found, stored)]
    assert trees[0] == trees[1] and "If (feature" in trees[0]
