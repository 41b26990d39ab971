"""Readers for the landed tables, each with a declared schema.

Times and dates in the check-in log and the roster are kept as text on read:
parsing is part of cleaning, and a declared all-text schema means a bad value
can never fail the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKINS_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.StringType()),
        T.StructField("check_in_time", T.StringType()),
        T.StructField("class_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "member_id",
            "status",
            "first_name",
            "last_name",
            "plan",
            "member_since",
            "plan_cancel_date",
            "plan_end_date",
        )
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RISK_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

IMPORTANCE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
        T.StructField("importance_std", T.DoubleType()),
    ]
)

RUN_METADATA_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("trained_on", T.StringType()),
        T.StructField("n_samples", T.LongType()),
        T.StructField("positive_rate", T.DoubleType()),
        T.StructField("pr_auc", T.DoubleType()),
        T.StructField("precision_at_top_share", T.DoubleType()),
        T.StructField("recall_at_top_share", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("categorical_features", T.ArrayType(T.StringType())),
        T.StructField(
            "best_params",
            T.StructType(
                [
                    T.StructField("learning_rate", T.DoubleType()),
                    T.StructField("max_iter", T.LongType()),
                    T.StructField("max_leaf_nodes", T.LongType()),
                ]
            ),
        ),
    ]
)

SCHEMAS = {
    "checkins": CHECKINS_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "export_inbox": EXPORT_LINES_SCHEMA,
    "risk_scores": RISK_SCORES_SCHEMA,
    "importance_snapshots": IMPORTANCE_SCHEMA,
    "run_metadata": RUN_METADATA_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table under ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkins")


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")
