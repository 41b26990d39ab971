"""The churn model on Spark MLlib.

Preprocessing is fitted on the training part only: z-scores use the training
rows' mean and population deviation (1 when zero), frozen into the pipeline as
a ``SQLTransformer`` so a saved model carries them; labels are one-hot encoded
over the values seen in training (alphabetical, unseen values all zeros). The
classifier is MLlib's gradient-boosted trees on log loss.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ChurnConfig
from . import ranking


def numeric_stats(train: DataFrame, cols: tuple[str, ...]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (1.0 when zero or undefined) per column: one aggregate row."""
    row = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    stats = {}
    for c in cols:
        mean = row[f"m_{c}"] if row[f"m_{c}"] is not None else 0.0
        std = row[f"s_{c}"]
        stats[c] = (float(mean), float(std) if std else 1.0)
    return stats


def standardizer(stats: dict[str, tuple[float, float]]) -> SQLTransformer:
    """A pipeline stage adding ``z_<column>`` with frozen statistics."""
    zs = ", ".join(f"(CAST({c} AS DOUBLE) - ({m!r})) / ({s!r}) AS z_{c}" for c, (m, s) in stats.items())
    return SQLTransformer(statement=f"SELECT *, {zs} FROM __THIS__")


def standardize(df: DataFrame, train: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    return standardizer(numeric_stats(train, cols)).transform(df)


def encoders(cats: tuple[str, ...]) -> list:
    """Indexers (alphabetical, unseen kept as an extra index) and a one-hot encoder
    that drops that extra slot, so unseen values encode as all zeros."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", stringOrderType="alphabetAsc", handleInvalid="keep")
        for c in cats
    ]
    # The indexer already reserves the last index for unseen values, and the
    # encoder's dropLast removes exactly that slot.
    onehot = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in cats],
        outputCols=[f"{c}_vec" for c in cats],
        dropLast=True,
    )
    return [*indexers, onehot]


def one_hot(df: DataFrame, train: DataFrame, cats: tuple[str, ...]) -> DataFrame:
    """``<column>_onehot`` arrays over the categories seen in ``train``."""
    model = Pipeline(stages=encoders(cats)).fit(train)
    out = model.transform(df)
    return out.select(
        *df.columns, *[vector_to_array(f"{c}_vec").alias(f"{c}_onehot") for c in cats]
    )


def churn_pipeline(train: DataFrame, config: ChurnConfig, **gbt_params) -> Pipeline:
    """Preprocessing fitted on ``train`` plus the boosted-trees classifier."""
    stats = numeric_stats(train, config.numeric_inputs)
    assembler = VectorAssembler(
        inputCols=[f"z_{c}" for c in config.numeric_inputs] + [f"{c}_vec" for c in config.categorical_inputs],
        outputCol="features",
    )
    params = dict(
        maxIter=config.gbt_rounds,
        stepSize=config.gbt_step,
        maxDepth=config.gbt_depth,
        minInstancesPerNode=config.gbt_min_rows_per_leaf,
        maxBins=config.gbt_bins,
        seed=config.seed,
        lossType="logistic",
        labelCol="label",
        featuresCol="features",
        checkpointInterval=10,
    )
    params.update(gbt_params)
    label = SQLTransformer(statement="SELECT *, CAST(churned AS DOUBLE) AS label FROM __THIS__")
    return Pipeline(stages=[standardizer(stats), label, *encoders(config.categorical_inputs), assembler, GBTClassifier(**params)])


def churn_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Input columns plus ``score``, the probability of churn; the rows may lack the label."""
    rows = df if "churned" in df.columns else df.withColumn("churned", F.lit(None).cast("bigint"))
    return model.transform(rows).select(*df.columns, vector_to_array("probability")[1].alias("score"))


def slot_sources(model: PipelineModel, config: ChurnConfig) -> list[str]:
    """Source column of every slot of the assembled feature vector, in order."""
    sources = list(config.numeric_inputs)
    indexers = [s for s in model.stages if s.__class__.__name__ == "StringIndexerModel"]
    for col, idx in zip(config.categorical_inputs, indexers):
        sources += [col] * len(idx.labels)
    return sources


def importances(model: PipelineModel, config: ChurnConfig) -> list[tuple[str, float]]:
    """Importance per model input column, summed over its slots (all seven columns)."""
    slot_weights = model.stages[-1].featureImportances.toArray()
    totals = {c: 0.0 for c in (*config.numeric_inputs, *config.categorical_inputs)}
    for src, w in zip(slot_sources(model, config), slot_weights):
        totals[src] += float(w)
    return sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))


class AveragePrecisionEvaluator(Evaluator):
    """Step-wise average precision of ``score`` against ``churned``, computed as a
    distributed aggregate (ties at a score are one step)."""

    def __init__(self, score_col: str = "score", label_col: str = "churned"):
        super().__init__()
        self.score_col = score_col
        self.label_col = label_col

    def _evaluate(self, dataset: DataFrame) -> float:
        if self.score_col not in dataset.columns:
            dataset = dataset.withColumn(self.score_col, vector_to_array("probability")[1])
        scored = dataset.select(F.col(self.score_col).alias("score"), F.col(self.label_col).cast("long").alias("churned"))
        return float(ranking.average_precision(scored).first()["pr_auc"])

    def isLargerBetter(self) -> bool:
        return True
