"""Registry of named queries. Each takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillcast.jobs import (
    audit,
    backfill,
    counts_merge,
    feature_export,
    forecast_monitor,
    log_store,
    nightly,
    refresh,
    shop_upsert,
    stored_series,
    text_ingest,
    validation,
)
from tillcast.models import (
    attribute_model,
    autoregression,
    baselines,
    dormancy,
    fortnight,
    intermittent,
    intervals,
    lag_regression,
    new_shops,
    reconciliation,
    repeat_payers,
    rhythms,
    smoothing,
)
from tillcast.plans import (
    anchor_days,
    daily_counts,
    event_types,
    feature_tables,
    history,
    inputs,
    organic,
    other_lags,
    panel,
    payers,
    point_in_time,
    rolling,
    scoring,
    segments,
)
from tillcast.reports import (
    day_effects,
    feature_health,
    feed_delays,
    market,
    series_shape,
    sketches,
    streaks,
    trade_areas,
)
from tillcast.streaming import (
    city_traffic,
    feed_routing,
    live_counts,
    live_features,
    silent_shops,
    view_conversion,
    view_visits,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query
    for query in (
        anchor_days.activity_span,
        anchor_days.min_span_filter,
        anchor_days.eligible_shop_join,
        anchor_days.warmup_filter,
        anchor_days.eligible_anchor_days,
        daily_counts.daily_pay_counts,
        daily_counts.daily_view_counts,
        daily_counts.daily_activity,
        daily_counts.dimension_enrich,
        event_types.event_type_lag_features,
        feature_tables.feature_table_strict,
        feature_tables.feature_projection,
        feature_tables.feature_table_zero_filled,
        feature_tables.preview,
        feature_tables.self_lag_features,
        feature_tables.cross_lag_features,
        history.history_lookup,
        inputs.scan_parquet,
        inputs.load_inputs,
        organic.organic_daily_activity,
        other_lags.same_weekday_lag_features,
        other_lags.multi_horizon_targets,
        other_lags.hourly_lag_features,
        panel.dense_daily_panel,
        payers.payer_mix_features,
        payers.view_to_pay_features,
        point_in_time.point_in_time_attributes,
        rolling.rolling_demand_features,
        scoring.next_day_scoring_features,
        segments.segment_weekly_lag_features,
        segments.neighbour_demand_features,
        backfill.feature_backfill_resume,
        counts_merge.daily_counts_merge,
        feature_export.feature_job,
        feature_export.feature_job_csv,
        feature_export.feature_job_zero_filled,
        feature_export.feature_job_from_series,
        audit.feature_table_audit,
        log_store.log_compaction_job,
        nightly.nightly_forecast_cycle,
        forecast_monitor.nightly_forecast_accuracy,
        refresh.feature_table_refresh,
        shop_upsert.shop_info_upsert,
        stored_series.calendar_columns,
        stored_series.daily_series_job,
        stored_series.sink_parquet,
        stored_series.sink_csv,
        stored_series.cache_daily_counts,
        text_ingest.text_time_ingest,
        validation.input_validation,
        day_effects.market_day_effects,
        feature_health.feature_row_attrition,
        feature_health.feature_drift_report,
        feature_health.lag_correlations,
        feed_delays.feed_delay_report,
        market.category_demand_rollup,
        market.top_shops_by_city,
        series_shape.seasonal_decomposition,
        series_shape.daily_anomalies,
        series_shape.level_shift_detection,
        sketches.approx_distinct_payers,
        sketches.approx_trailing_reach,
        sketches.approx_daily_count_quantiles,
        sketches.approx_heavy_accounts,
        streaks.activity_streaks,
        trade_areas.shop_trade_areas,
        attribute_model.attribute_pay_forecast,
        attribute_model.forecast_explanations,
        autoregression.per_shop_autoregression,
        baselines.baseline_forecast_backtest,
        dormancy.shop_dormancy_risk,
        fortnight.fortnight_pay_forecast,
        intermittent.demand_pattern_classes,
        intermittent.intermittent_pay_forecast,
        intervals.pay_forecast_intervals,
        lag_regression.linear_pay_forecast,
        lag_regression.lag_depth_selection,
        new_shops.new_shop_demand,
        reconciliation.reconciled_pay_forecast,
        repeat_payers.repeat_payer_forecast,
        rhythms.shop_rhythm_clusters,
        smoothing.seasonal_smoothing_forecast,
        city_traffic.stream_city_payment_traffic,
        feed_routing.stream_feed_late_routing,
        live_counts.stream_daily_counts,
        live_features.stream_feature_table,
        silent_shops.stream_silent_shop_alerts,
        view_conversion.stream_view_conversion,
        view_visits.stream_view_visits,
    )
}


def get_reference_sql(query_name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it cannot be expressed in SQL."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
