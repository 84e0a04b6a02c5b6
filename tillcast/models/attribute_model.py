"""The full forecast model, using lag, calendar and shop attribute features, with per-feature explanations."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.functions.dates import WEEKDAYS, calendar_parts
from tillcast.functions.wide import double_array_sql
from tillcast.models.lag_regression import LOG_PAYMENTS, TEST_FROM, split_anchors
from tillcast.models.level_effects import LevelModel, fit_with_levels
from tillcast.operators.dimension import join_shop_attributes, deduplicate_shops
from tillcast.plans.feature_tables import LAG_COLUMNS, build_strict_anchors
from tillcast.sources.folders import scratch_folder
from tillcast.sources.readers import Inputs, empty_table, read_inputs
from tillcast.sources.schemas import SHOP_ATTRIBUTES


class Term(NamedTuple):
    """A model input expression and the feature columns its contribution is attributed to."""

    sql: str
    features: tuple[str, ...]
    is_categorical: bool


_AMOUNTS = ("per_pay", "comment_cnt")
# Categorical effects are fitted in this order, from coarse to fine.
_CATEGORIES = (
    "shop_level",
    "score",
    "category1",
    "city_name",
    "category2",
    "category3",
    "location_id",
)


def _is_valid_amount(amount_col: str) -> str:
    """Build a SQL predicate that rejects null, negative, infinite and NaN amounts. Spark orders NaN above infinity."""
    return f"({amount_col} >= 0 AND {amount_col} < double('inf')) IS TRUE"


ATTRIBUTE_TERMS = (
    *(
        Term(f"IF({_is_valid_amount(name)}, log1p({name}), 0)", (name,), False)
        for name in _AMOUNTS
    ),
    *(Term(f"int({_is_valid_amount(name)})", (name,), False) for name in _AMOUNTS),
    *(Term(name, (name,), True) for name in _CATEGORIES),
)
FULL_TERMS = (
    *(Term(f"ln({lag})", (lag,), False) for lag in LAG_COLUMNS),
    # Forecast months never appear in the training data, so time is modelled as a linear trend in years.
    Term("year - 2000 + month / 12", ("year", "month"), False),
    Term("day / 31", ("day",), False),
    *(Term(f"int(DoW = '{weekday}')", ("DoW",), False) for weekday in WEEKDAYS),
    *ATTRIBUTE_TERMS,
    # Interaction term: weekly seasonality differs by shop category.
    Term("concat_ws(' ', DoW, category1)", ("DoW", "category1"), True),
)
FEATURE_KINDS = {
    **dict.fromkeys(LAG_COLUMNS, "lag"),
    **dict.fromkeys(("year", "month", "day", "DoW"), "calendar"),
    **dict.fromkeys(SHOP_ATTRIBUTES, "attribute"),
}
_IDENTITY = ("shop_id", "event_date AS anchor_date", "pay_events")
_FORECASTS = "shop_id bigint, anchor_date date, pay_events bigint, predicted double"
_EXPLANATIONS = f"{_FORECASTS}, baseline double, feature string, feature_kind string, contribution double"


def fit_additive_model(
    train_df: DataFrame, label: str, terms: tuple[Term, ...]
) -> LevelModel | None:
    """Fit a regularised additive model of ``label``. Return None if the training set is empty."""
    numeric_exprs = [term.sql for term in terms if not term.is_categorical]
    return fit_with_levels(
        train_df,
        label,
        numeric_exprs,
        [term.sql for term in terms if term.is_categorical],
    )


def split_features(inputs: Inputs, test_from: date) -> tuple[DataFrame, DataFrame]:
    """Join deduplicated shop attributes to the features and split into train and test sets at ``test_from``."""
    features_df = join_shop_attributes(
        build_strict_anchors(inputs.payments, inputs.views),
        deduplicate_shops(inputs.shops),
    )
    train_df, test_df = split_anchors(
        features_df, test_from, SHOP_ATTRIBUTES + LAG_COLUMNS
    )
    return train_df.select("*", *calendar_parts()), test_df.select(
        "*", *calendar_parts()
    )


def train_full_model(
    inputs: Inputs, test_from: date, model_dir: str
) -> DataFrame | None:
    """Train on dates before ``test_from``, save the model and return the test set, or None without training data."""
    train_df, test_df = split_features(inputs, test_from)
    model = fit_additive_model(train_df, LOG_PAYMENTS, FULL_TERMS)
    if model is None:
        return None
    model.save(model_dir)
    return test_df


def forecast(model_dir: str, features_df: DataFrame) -> DataFrame:
    """Score each feature row with the saved model and return actual and ``predicted`` payments."""
    scored_df = LevelModel.load(features_df.sparkSession, model_dir).apply(features_df)
    return scored_df.selectExpr(*_IDENTITY, "exp(value) AS predicted")


def explain_predictions(model_dir: str, features_df: DataFrame) -> DataFrame:
    """Return the saved model's log-scale feature contributions, with one row per prediction and feature.

    Each ``contribution`` is relative to the average training row, whose prediction is ``baseline``. The model
    is additive, so the decomposition is exact: ``predicted = baseline * exp(sum of contributions)``. The
    contribution of a two-feature term is split equally between its features.
    """
    model = LevelModel.load(features_df.sparkSession, model_dir)
    contributions_sql = double_array_sql(
        _contribution_sql(model, feature) for feature in FEATURE_KINDS
    )
    forecasts_df = model.apply(features_df).selectExpr(
        *_IDENTITY, "exp(value) AS predicted", f"{contributions_sql} AS shares"
    )
    return forecasts_df.select(
        "*", F.posexplode_outer("shares").alias("position", "contribution")
    ).select(
        *forecasts_df.columns[:-1],
        F.exp(F.lit(model.mean_value)).alias("baseline"),
        F.get(F.lit(list(FEATURE_KINDS)), "position").alias("feature"),
        F.get(F.lit(list(FEATURE_KINDS.values())), "position").alias("feature_kind"),
        "contribution",
    )


def _contribution_sql(model: LevelModel, feature: str) -> str:
    return " + ".join(
        f"{model.deviation(sql)} / {len(names)}"
        for sql, names, _ in FULL_TERMS
        if feature in names
    )


def attribute_pay_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train and save a model on lag, calendar and shop attribute features, then forecast test-period payments."""
    model_dir = scratch_folder(spark, "attribute-model")
    test_df = train_full_model(read_inputs(spark, data_dir), test_from, model_dir)
    return (
        empty_table(spark, StructType.fromDDL(_FORECASTS))
        if test_df is None
        else forecast(model_dir, test_df)
    )


def forecast_explanations(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the contribution of each lag, calendar feature and shop attribute to each full-model forecast.

    Uses the model saved in ``model_dir`` if given; otherwise trains and saves one first.
    """
    inputs = read_inputs(spark, data_dir)
    if model_dir:
        return explain_predictions(model_dir, split_features(inputs, test_from)[1])
    model_dir = scratch_folder(spark, "attribute-model")
    test_df = train_full_model(inputs, test_from, model_dir)
    return (
        empty_table(spark, StructType.fromDDL(_EXPLANATIONS))
        if test_df is None
        else explain_predictions(model_dir, test_df)
    )
