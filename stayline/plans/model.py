"""Jobs that fit, evaluate, tune and apply the churn model."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import EXPORT_CONFIG, ChurnConfig
from ..operators import labels as label_ops
from ..operators import model as ops
from ..operators import ranking
from ..sources.store import SnapshotStore, date_text, inputs_tag, own_copy
from . import labels as label_plans
from .common import Snapshot, snapshot
from .metrics import RUN_KIND, run_record

MODEL_KIND = "model"
MODEL_FORMAT = "mllib"
IMPORTANCE_KIND = "feature_importance"
TUNING_KIND = "model_tuning"
# Boosting gives a task this many rows up to FEW_TASKS tasks; beyond, tasks grow up to MOST_ROWS_PER_TASK.
ROWS_PER_TASK = 50_000
FEW_TASKS = 24
MOST_ROWS_PER_TASK = 500_000


def _split_rows(training: DataFrame, config: ChurnConfig) -> DataFrame:
    split = ranking.stratified_split(training, config).select("member_id", "holdout")
    return training.join(split, "member_id")


def standardize_numeric(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    rows = _split_rows(snapshot(spark, data_dir, config).training(), config)
    out = ops.standardize(rows, rows.filter(~F.col("holdout")), config.numeric_inputs)
    return out.select("member_id", "holdout", *[f"z_{c}" for c in config.numeric_inputs])


def one_hot_encode(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    rows = _split_rows(snapshot(spark, data_dir, config).training(), config)
    out = ops.one_hot(rows, rows.filter(~F.col("holdout")), config.categorical_inputs)
    return out.select("member_id", *[f"{c}_onehot" for c in config.categorical_inputs])


def few_tasks(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` in as few partitions as their number allows: boosting runs many short jobs over them.

    Each job adds up the partitions' statistics in as many tasks again, so its
    overhead grows with the square of their number.
    """
    return own_copy(rows.repartition(max(1, min(count // ROWS_PER_TASK, FEW_TASKS), count // MOST_ROWS_PER_TASK)))


def store_model(store: SnapshotStore, kind: str, model: PipelineModel, as_of: dt.datetime, inputs: str) -> None:
    """Save a fitted model in a folder of its own, then make it the current one of its date."""
    run = store.new_run(kind, MODEL_FORMAT)
    model.write().save(f"{run}/snapshot_date={date_text(as_of)}")
    store.commit(run, [date_text(as_of)], inputs)


def _fit(store: SnapshotStore, rows: DataFrame, as_of: dt.datetime, config: ChurnConfig, inputs: str) -> PipelineModel:
    """Fit and store the model of split, labelled rows."""
    train = rows.filter(~F.col("holdout"))
    model = ops.churn_pipeline(train, config).fit(train)
    store_model(store, MODEL_KIND, model, as_of, inputs)
    return model


def _importance_rows(spark: SparkSession, model: PipelineModel | None, config: ChurnConfig) -> DataFrame:
    rows = [(name, weight, 0.0) for name, weight in ops.importances(model, config)] if model else []
    return spark.createDataFrame(rows, "feature string, importance double, importance_std double").orderBy(F.desc("importance"), "feature")


def train_gradient_boosted_model(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Fit the churn model on the labelled snapshot and record the run.

    When a class has fewer than two rows no model is fitted and the record's
    metrics are null. Otherwise the fitted pipeline, the run record (JSON) and
    per-column importances are written under the snapshot date.
    """
    snap = snapshot(spark, data_dir, config)
    store = SnapshotStore.for_source(spark, data_dir)
    labelled = label_plans.store_training(store, snap.features(), snap.as_of, label_plans.label_mode(snap))
    trained_on = date_text(snap.as_of)
    check = label_ops.trainability(labelled).first()
    if not check["trainable"]:
        record = label_ops.positive_rate(labelled).select(
            F.lit(config.model_type).alias("model_type"),
            F.lit(trained_on).alias("trained_on"),
            F.col("training_rows").alias("n_samples"),
            "positive_rate",
            *[F.lit(None).cast("double").alias(c) for c in ("pr_auc", "precision_at_top_share", "recall_at_top_share")],
        )
        return store.publish(RUN_KIND, record, snap.as_of, fmt="json")
    rows = few_tasks(_split_rows(labelled, config), check["rows"])
    model = _fit(store, rows, snap.as_of, config, inputs_tag(spark, data_dir, config))
    holdout = ops.churn_probability(model, rows.filter(F.col("holdout"))).select("member_id", "score", "churned")
    store.write(IMPORTANCE_KIND, _importance_rows(spark, model, config), snap.as_of, fmt="csv", single_file=True)
    return store.publish(RUN_KIND, run_record(labelled, own_copy(holdout), config, trained_on), snap.as_of, fmt="json")


def fitted_model(spark: SparkSession, data_dir: str, config: ChurnConfig) -> tuple[PipelineModel | None, Snapshot]:
    """The model stored for the same inputs and settings, fitting it first when there
    is none; None where the labels cannot train one."""
    snap, store = snapshot(spark, data_dir, config), SnapshotStore.for_source(spark, data_dir)
    inputs = inputs_tag(spark, data_dir, config)
    stored = store.versions(MODEL_KIND, MODEL_FORMAT).get(date_text(snap.as_of))
    if stored and stored.inputs == inputs:
        return PipelineModel.load(stored.path), snap
    labelled = own_copy(snap.training())
    check = label_ops.trainability(labelled).first()
    if not check["trainable"]:
        return None, snap
    return _fit(store, few_tasks(_split_rows(labelled, config), check["rows"]), snap.as_of, config, inputs), snap


def score_members(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Churn probability for every labelled member from the snapshot's model; null without one."""
    model, snap = fitted_model(spark, data_dir, config)
    rows = _split_rows(snap.training(), config)
    scored = ops.churn_probability(model, rows) if model else rows.withColumn("score", F.lit(None).cast("double"))
    return scored.select("member_id", "holdout", "score")


def feature_importance(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Per-column importances of the snapshot's model, largest first."""
    return _importance_rows(spark, fitted_model(spark, data_dir, config)[0], config)


TUNING_GRID = {"maxDepth": (3, 5), "stepSize": (0.1, 0.05)}
TUNING_FOLDS = 3


def tune_churn_model(spark: SparkSession, data_dir: str, config: ChurnConfig = EXPORT_CONFIG) -> DataFrame:
    """Choose boosting depth and step by cross-validated average precision.

    Folds come from a seeded hash of each member id, so they are stable under
    repartitioning. The z-score statistics come from all labelled rows; the
    label encoders and the trees are refitted inside each fold. Records every candidate's mean average precision and marks the
    best, written as JSON under the snapshot date.
    """
    snap = snapshot(spark, data_dir, config)
    labelled = label_plans.make_training_frame(spark, data_dir, config)
    folds = labelled.withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(config.seed), F.col("member_id")), F.lit(TUNING_FOLDS)).cast("int")
    )
    folds = few_tasks(folds, folds.count())
    pipeline = ops.churn_pipeline(folds, config)
    gbt = pipeline.getStages()[-1]
    grid = ParamGridBuilder()
    for name, values in TUNING_GRID.items():
        grid = grid.addGrid(gbt.getParam(name), list(values))
    maps = grid.build()
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=maps,
        evaluator=ops.AveragePrecisionEvaluator(),
        foldCol="fold",
        seed=config.seed,
        parallelism=4,
    )
    cv_model = cv.fit(folds)
    best = max(range(len(maps)), key=lambda i: cv_model.avgMetrics[i])
    rows = [
        (
            int(m[gbt.getParam("maxDepth")]),
            float(m[gbt.getParam("stepSize")]),
            config.gbt_rounds,
            float(cv_model.avgMetrics[i]),
            i == best,
        )
        for i, m in enumerate(maps)
    ]
    schema = T.StructType(
        [
            T.StructField("max_depth", T.IntegerType()),
            T.StructField("step_size", T.DoubleType()),
            T.StructField("rounds", T.IntegerType()),
            T.StructField("cv_average_precision", T.DoubleType()),
            T.StructField("best", T.BooleanType()),
        ]
    )
    result = spark.createDataFrame(rows, schema)
    return SnapshotStore.for_source(spark, data_dir).publish(TUNING_KIND, result, snap.as_of, fmt="json")
