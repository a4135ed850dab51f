"""Scalar Column builders. All are built-in Spark expressions, so they stay in whole-stage codegen."""

from vigil.functions.clock import age_years, ceil_hour, elapsed_hours, hours_between, relative_hour
from vigil.functions.clinical import discretize, gcs_score, logistic_score, oxygenation, text_flag

__all__ = [
    "age_years",
    "ceil_hour",
    "discretize",
    "elapsed_hours",
    "gcs_score",
    "hours_between",
    "logistic_score",
    "oxygenation",
    "relative_hour",
    "text_flag",
]
