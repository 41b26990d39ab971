"""stayline: churn and retention analytics for membership businesses, on Spark.

From a check-in log and an optional member roster it cleans the inputs, builds
point-in-time member features, computes monthly cohort retention, labels churn,
trains and evaluates a gradient-boosted model with Spark MLlib, and produces
outreach shortlists and reporting tables, all as DataFrame operations.
"""

from importlib import import_module

from .config import EXPORT_CONFIG, ChurnConfig

# The main jobs, imported on first use, as Spark's workers import the package too.
_JOBS = {"generate_feature_store": "features", "make_training_frame": "labels", "train_gradient_boosted_model": "model"}

__all__ = ["ChurnConfig", "EXPORT_CONFIG", *_JOBS]


def __getattr__(name: str):
    if name in _JOBS:
        return getattr(import_module(f".plans.{_JOBS[name]}", __name__), name)
    raise AttributeError(f"module {__name__!r} has no attribute {name!r}")
