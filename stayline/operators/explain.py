"""Why members are on the shortlist: what each model input adds to their score."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ChurnConfig
from .model import churn_probability


def _by_input(rows: DataFrame, config: ChurnConfig, *keep: str) -> DataFrame:
    """One row per row and model input: its name, and its value as ``number`` or ``category``."""
    number = lambda c: F.struct(F.lit(c).alias("feature"), F.col(c).cast("long").alias("number"), F.lit(None).cast("string").alias("category"))
    category = lambda c: F.struct(F.lit(c).alias("feature"), F.lit(None).cast("long").alias("number"), F.col(c).alias("category"))
    inputs = F.array(*map(number, config.numeric_inputs), *map(category, config.categorical_inputs))
    return rows.select(*keep, F.explode(inputs).alias("input")).select(*keep, "input.*")


def input_effects(model: PipelineModel | None, listed: DataFrame, rows: DataFrame, config: ChurnConfig) -> DataFrame:
    """Score of every listed member, and how much each model input raises or lowers it.

    An input's effect is the score minus its mean when that input alone takes the
    value it has in each of ``rows`` in turn. Equal values are scored once and
    weighted, so the model sees the listed members times the distinct values.
    ``listed`` is a shortlist of bounded length and is broadcast. Without a model,
    score and effect are null.
    """
    inputs = (*config.numeric_inputs, *config.categorical_inputs)
    own = _by_input(listed, config, "member_id").select("member_id", "feature", F.coalesce(F.col("number").cast("string"), "category").alias("value"))
    if model is None:
        return own.withColumns({"score": F.lit(None).cast("double"), "effect": F.lit(None).cast("double")})
    scored = churn_probability(model, listed.select("member_id", *inputs))
    values = _by_input(rows, config).groupBy("feature", "number", "category").agg(F.count("*").alias("n"))
    cases = values.join(F.broadcast(scored.withColumnRenamed("score", "own_score").withColumn("feature", F.explode(F.array(*map(F.lit, inputs))))), "feature")
    swapped = {c: F.when(F.col("feature") == c, F.col("number")).otherwise(F.col(c)) for c in config.numeric_inputs}
    swapped |= {c: F.when(F.col("feature") == c, F.col("category")).otherwise(F.col(c)) for c in config.categorical_inputs}
    # The mean of the differences is exactly 0 where the model doesn't use an input.
    effects = churn_probability(model, cases.withColumns(swapped)).groupBy("member_id", "feature").agg(
        F.first("own_score").alias("score"), (F.sum((F.col("own_score") - F.col("score")) * F.col("n")) / F.sum("n")).alias("effect")
    )
    return own.join(effects, ["member_id", "feature"]).select("member_id", "feature", "value", "score", "effect")
