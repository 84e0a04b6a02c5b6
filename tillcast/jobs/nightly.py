"""Nightly cycle: ingest the daily feed, refit the linear model and publish next-day forecasts."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.concurrency import map_concurrently
from tillcast.models.fitting import MOMENTS_SCHEMA, Moments, moments_by
from tillcast.models.lag_regression import LOG_PAYMENTS, log_lag_terms
from tillcast.models.linear_model import MODEL_SCHEMA, LinearModel
from tillcast.operators.counts import (
    SERIES,
    aggregate_activity,
    aggregate_daily_activity,
)
from tillcast.operators.eligibility import STRICT_RULE, payment_date
from tillcast.operators.feed import (
    LateDeliveryError,
    count_events_per_delivery,
    get_pending_deliveries,
    get_distinct_valid_events,
)
from tillcast.operators.lags import with_lags
from tillcast.operators.sizing import spread
from tillcast.operators.timeline import Timeline
from tillcast.operators.zones import Zoning, build_zone_filter
from tillcast.plans.feature_tables import LAG_DAYS, LAG_DEPTH, build_anchors
from tillcast.plans.scoring import build_scoring_lags
from tillcast.sources.batch_tables import AppendTable
from tillcast.sources.folders import scratch_folder
from tillcast.sources.part_tables import PartitionedTable
from tillcast.sources.readers import empty_table, read_logs, read_table
from tillcast.sources.writers import materialize

_COUNTS_SCHEMA = (
    "shop_id bigint, event_date date, pay_events bigint, view_events bigint,"
    " received_date date, zone bigint, is_first boolean"
)
_FORECAST_SCHEMA = "run_date date, shop_id bigint, predicted double"
_TERMS = (*log_lag_terms(), LOG_PAYMENTS)
_ZONING = Zoning(("shop_id",), LAG_DEPTH)
_STEP = ("previous", "night")
_VERSIONS = Timeline(("shop_id", "night", "as_of"), "event_date")


class NightlyCycle:
    """Maintain daily counts, plus one model and one set of forecasts per nightly run.

    Counts are stored with their received date, so a rerun uses the same point-in-time data as the
    original run. A run is complete once its forecasts are written.

    Only the first run scans the full history. The moments used to fit a ridge model are additive, so later
    runs update an earlier run's moments by replacing the contribution of anchors affected by new counts.
    Forecasts need only the last 14 days and each shop's first payment date, which is stored separately.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._counts = AppendTable(
            spark,
            f"{folder}/counts",
            _COUNTS_SCHEMA,
            partition_by=["is_first"],
            sort_by=["zone"],
        )

    def load_logs(self, payments: DataFrame, views: DataFrame) -> None:
        """Store daily counts from both logs, unless already loaded. Nightly runs never reread the logs."""
        if "logs" not in self._counts.batches:
            counts = aggregate_daily_activity(
                payments, views, payments.count() + views.count()
            )
            self._counts.apply(
                "logs",
                self._laid_out(
                    counts.withColumn("received_date", F.lit(None).cast("date"))
                ),
            )

    def run_pending(self, feed: DataFrame, max_nights: int | None = None) -> list[date]:
        """Process and return the pending run dates of a feed of complete daily deliveries, oldest first.

        Raises ``LateDeliveryError`` if an already ingested delivery has new events.
        """
        forecasts = self._forecasts()
        delivery_sizes = count_events_per_delivery(feed)
        pending_dates = sorted(
            run_date
            for run_date in delivery_sizes
            if not forecasts.is_finished(run_date)
        )[:max_nights]
        self._take_in(feed, delivery_sizes, max(pending_dates, default=date.min))
        self._refit_and_publish(pending_dates)
        return pending_dates

    def run_night(self, feed: DataFrame, run_date: date) -> None:
        """Run the cycle on all deliveries through ``run_date``, overwriting only that run's model and forecasts."""
        self._take_in(feed, count_events_per_delivery(feed), run_date)
        self._refit_and_publish([run_date])

    def nights(self) -> list[date]:
        """Return the dates of completed runs, oldest first."""
        return [date.fromisoformat(run_date) for (run_date,) in self._forecasts().parts]

    def read(self) -> DataFrame:
        """Return the next-day payment forecasts per run date and shop."""
        return self._forecasts().read().drop("run_no")

    def model_of(self, run_date: date) -> LinearModel:
        """Load the model saved for ``run_date``."""
        return LinearModel.from_table(
            self._models().read().filter(F.col("run_date") == run_date)
        )

    def counts_known_on(self, as_of_date: date) -> DataFrame:
        """Return the counts available as of the given date, with one row per shop, event date and delivery."""
        return self._counts.read(_is_available_as_of(F.lit(as_of_date)))

    def _take_in(
        self, feed: DataFrame, delivery_sizes: dict[date, int], through: date
    ) -> None:
        """Ingest counts for pending deliveries up to and including ``through``, scanning the feed once."""
        pending_batches = {
            day: batch_id
            for day, batch_id in get_pending_deliveries(
                delivery_sizes, self._counts.batches
            ).items()
            if day <= through
        }
        if not pending_batches:
            return
        if any(
            run_date >= min(pending_batches).isoformat()
            for (run_date,) in self._sums().parts
        ):
            raise LateDeliveryError(
                f"the delivery of {min(pending_batches)} came after that night or a later one was run"
            )
        events = get_distinct_valid_events(feed).filter(
            F.col("received_date").isin(list(pending_batches))
        )
        counts = self._laid_out(
            aggregate_activity(events, "event_date", "received_date")
        )
        counts = materialize(counts, "feed-counts", ["received_date"])
        for day, batch_id in pending_batches.items():
            self._counts.apply(batch_id, counts.filter(F.col("received_date") == day))

    def _laid_out(self, counts: DataFrame) -> DataFrame:
        """Add the zone, and flag each shop's first payment date per delivery if it precedes all stored ones."""
        stored_first_dates = (
            self._counts.read(F.col("is_first"))
            .groupBy("shop_id")
            .agg(F.min("event_date").alias("stored_first"))
        )
        first_date = F.min(payment_date()).over(
            Window.partitionBy("shop_id", "received_date")
        )
        is_first = first_date.eqNullSafe(F.col("event_date")) & F.expr(
            "stored_first IS NULL OR event_date < stored_first"
        )
        return _ZONING.placed(
            counts.join(stored_first_dates, "shop_id", "left").withColumn(
                "is_first", is_first
            )
        )

    def _refit_and_publish(self, run_dates: list[date]) -> None:
        moments = self._sums_of(run_dates) if run_dates else {}
        stored_moments = self._sums()
        models = self._models()
        forecasts = self._forecasts()

        def publish(run_date: date) -> None:
            stored_moments.write(moments[run_date].to_table(self.spark), run_date)
            if not moments[run_date].rows:
                forecasts.write(empty_table(self.spark, forecasts.schema), run_date)
                return
            model = moments[run_date].fit(LOG_PAYMENTS, log_lag_terms())
            models.write(model.to_table(self.spark), run_date)
            available_counts = self.counts_known_on(run_date)
            is_recent = F.col("event_date") > run_date - timedelta(LAG_DEPTH)
            scoring_counts = available_counts.filter(is_recent).union(
                available_counts.filter(F.col("is_first") & ~is_recent)
            )
            features = build_scoring_lags(scoring_counts, run_date + timedelta(days=1))
            forecasts.write(
                features.select("shop_id", F.exp(model.predict()).alias("predicted")),
                run_date,
            )

        map_concurrently(self.spark, publish, run_dates)

    def _sums_of(self, run_dates: list[date]) -> dict[date, Moments]:
        """Compute each run's training moments incrementally from the previous run. Dates must be ascending."""
        stored_moments = self._sums()
        empty_moments = Moments.empty(_TERMS)
        earlier_dates = [
            date.fromisoformat(run_date)
            for (run_date,) in stored_moments.parts
            if run_date < run_dates[0].isoformat()
        ]
        if earlier_dates:
            run_dates = [earlier_dates[-1], *run_dates]
            moments = {
                run_dates[0]: Moments.from_table(
                    _TERMS,
                    stored_moments.read().filter(F.col("run_date") == run_dates[0]),
                )
            }
        else:
            # Each shop has few rows, so one shuffle by shop serves both the aggregation and the lag windows.
            available_counts = spread(
                self.counts_known_on(run_dates[0]),
                self._counts.read().count(),
                "shop_id",
            )
            daily_counts = _sum_counts(available_counts, "shop_id", "event_date")
            moments = {
                run_dates[0]: moments_by(
                    build_anchors(daily_counts), F.lit(0), _TERMS
                ).get(0, empty_moments)
            }
        if date_pairs := list(pairwise(run_dates)):
            moments_by_version = moments_by(
                self._anchors_near_news(date_pairs), F.struct("night", "as_of"), _TERMS
            )
            for previous_date, run_date in date_pairs:
                new_moments, old_moments = (
                    moments_by_version.get((run_date, as_of), empty_moments)
                    for as_of in (run_date, previous_date)
                )
                moments[run_date] = moments[previous_date] + (new_moments - old_moments)
        return moments

    def _anchors_near_news(self, date_pairs: list[tuple[date, date]]) -> DataFrame:
        """Return the anchors near newly available counts, as of both dates in each (previous, current) run pair."""
        pairs_sql = ", ".join(
            f"struct(DATE '{start}' AS previous, DATE '{end}' AS night)"
            for start, end in date_pairs
        )
        start_date = date_pairs[0][0]
        new_counts = self._counts.read(
            (F.col("received_date") > start_date) | (F.col("event_date") > start_date)
        )
        new_counts = new_counts.selectExpr(
            "shop_id", "event_date", "received_date", f"inline(array({pairs_sql}))"
        )
        new_counts = new_counts.filter(
            _is_available_as_of(F.col("night"))
            & ~_is_available_as_of(F.col("previous"))
        )

        first_dates = self._counts.read(F.col("is_first"))
        shops = (
            new_counts.select("shop_id", *_STEP).distinct().join(first_dates, "shop_id")
        )
        shops = shops.groupBy("shop_id", *_STEP).agg(
            *(
                F.min(
                    F.when(_is_available_as_of(F.col(date_col)), F.col("event_date"))
                ).alias(f"{date_col}_first")
                for date_col in _STEP
            )
        )
        # An earlier first payment ends the warm-up sooner, so days after the old first date can become eligible.
        newly_eligible_sql = f"IF(night_first < previous_first, previous_first + {STRICT_RULE.warmup - LAG_DEPTH}, NULL)"
        affected_dates = new_counts.join(shops, ["shop_id", *_STEP]).withColumn(
            "day", F.expr(f"explode(array(event_date, {newly_eligible_sql}))")
        )
        affected_zones = _ZONING.reach(
            affected_dates,
            F.col("day") - LAG_DEPTH,
            F.col("day") + LAG_DEPTH,
            *shops.columns[1:],
        )
        affected_zones = materialize(affected_zones.distinct(), "night-reach")

        affected_counts = self._counts.read(build_zone_filter(affected_zones)).join(
            affected_zones, ["shop_id", "zone"]
        )
        # Row estimate: each affected zone covers a block of days, in two as-of versions.
        affected_counts = spread(
            affected_counts,
            2 * _ZONING.block_days * affected_zones.count(),
            "shop_id",
            "night",
        )
        versioned_counts = affected_counts.selectExpr(
            "*",
            "stack(2, previous, previous_first, night, night_first) AS (as_of, first_date)",
        )
        series = _sum_counts(
            versioned_counts.filter(_is_available_as_of(F.col("as_of"))),
            *_VERSIONS.keys,
            "first_date",
            "event_date",
        )
        lagged = with_lags(series, SERIES, LAG_DAYS, "drop", _VERSIONS)
        return lagged.filter(F.col("pay_events").isNotNull() & STRICT_RULE.warmed_up())

    def _forecasts(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/forecasts", _FORECAST_SCHEMA, ["run_date"]
        )

    def _models(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.folder}/models",
            f"run_date date, {MODEL_SCHEMA}",
            ["run_date"],
        )

    def _sums(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.folder}/sums",
            f"run_date date, {MOMENTS_SCHEMA}",
            ["run_date"],
        )


def _is_available_as_of(as_of_date: Column) -> Column:
    """Return a predicate for counts both received and dated on or before ``as_of_date``."""
    return (
        F.col("received_date").isNull() | (F.col("received_date") <= as_of_date)
    ) & (F.col("event_date") <= as_of_date)


def _sum_counts(counts: DataFrame, *key: str) -> DataFrame:
    return counts.groupBy(*key).agg(*(F.sum(series).alias(series) for series in SERIES))


def run_nightly_cycle(spark: SparkSession, data_dir: str) -> NightlyCycle:
    """Create a cycle in the shared scratch folder, run it for every delivery date in the feed and return it."""
    cycle = NightlyCycle(spark, scratch_folder(spark, "nightly"))
    cycle.load_logs(*read_logs(spark, data_dir))
    cycle.run_pending(read_table(spark, data_dir, "event_feed"))
    return cycle


def nightly_forecast_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly cycle over the feed and return the forecasts published by each run."""
    return run_nightly_cycle(spark, data_dir).read()
