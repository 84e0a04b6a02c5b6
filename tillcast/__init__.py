"""Daily lag features, reports and demand forecasts from shop payment and view logs.

This package exports the API for building feature tables. See ``tillcast.catalog`` for all other queries.
"""

from tillcast.jobs.feature_export import export_features
from tillcast.operators.eligibility import HistoryRule
from tillcast.operators.lags import with_lags
from tillcast.operators.timeline import Timeline
from tillcast.plans.feature_tables import (
    ORIGINAL_LAG_DAYS,
    strict_features,
    zero_filled_features,
)
from tillcast.plans.scoring import scoring_features
from tillcast.sources.readers import read_inputs

__all__ = [
    "ORIGINAL_LAG_DAYS",
    "HistoryRule",
    "Timeline",
    "export_features",
    "read_inputs",
    "scoring_features",
    "strict_features",
    "with_lags",
    "zero_filled_features",
]
