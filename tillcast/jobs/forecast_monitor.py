"""Monitor the accuracy of published nightly forecasts against actual payments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import map_concurrently
from tillcast.jobs.nightly import NightlyCycle, run_nightly_cycle
from tillcast.sources.part_tables import PartitionedTable

_SCORES_SCHEMA = (
    "run_date date, scored_on date, n_forecasts bigint, predicted_events double, actual_events bigint,"
    " mae double, rmse double"
)


class ForecastMonitor:
    """Compute and store error metrics for all earlier forecasts as of each nightly run.

    Late-arriving payments keep increasing the actual counts, so a forecast is re-evaluated on every later
    run date, using only the data available on that date. Forecasts and models are never modified.
    """

    def __init__(self, cycle: NightlyCycle):
        self._cycle = cycle

    def score_pending(self) -> list[date]:
        """Evaluate forecasts as of each completed run that has no scores yet, and return those run dates."""
        scores = self._scores()
        pending_dates = [
            as_of_date
            for as_of_date in self._cycle.nights()
            if not scores.is_finished(as_of_date)
        ]
        map_concurrently(
            self._cycle.spark,
            lambda as_of_date: scores.write(self._errors_on(as_of_date), as_of_date),
            pending_dates,
        )
        return pending_dates

    def score_night(self, as_of_date: date) -> None:
        """Evaluate forecasts as of the given date, overwriting only that date's partition."""
        self._scores().write(self._errors_on(as_of_date), as_of_date)

    def read(self) -> DataFrame:
        """Return one row of metrics per forecast run date and later evaluation date."""
        return self._scores().read().drop("run_no")

    def _errors_on(self, as_of_date: date) -> DataFrame:
        first_forecast_day = min(self._cycle.nights(), default=as_of_date) + timedelta(
            days=1
        )
        payments = self._cycle.counts_known_on(as_of_date).filter(
            F.col("event_date") >= first_forecast_day
        )
        actuals = payments.select(
            F.date_sub("event_date", 1).alias("run_date"), "shop_id", "pay_events"
        )
        forecasts = self._cycle.read().filter(F.col("run_date") < as_of_date)
        forecasts_with_actuals = (
            forecasts.unionByName(actuals, allowMissingColumns=True)
            .groupBy("run_date", "shop_id")
            .agg(
                F.max("predicted").alias("predicted"),
                F.coalesce(F.sum("pay_events"), F.lit(0)).alias("actual"),
            )
            .filter("predicted IS NOT NULL")
        )
        error = F.col("predicted") - F.col("actual")
        return forecasts_with_actuals.groupBy("run_date").agg(
            F.count("*").alias("n_forecasts"),
            F.sum("predicted").alias("predicted_events"),
            F.sum("actual").alias("actual_events"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )

    def _scores(self) -> PartitionedTable:
        return PartitionedTable(
            self._cycle.spark,
            f"{self._cycle.folder}/scores",
            _SCORES_SCHEMA,
            ["scored_on"],
        )


def nightly_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for each nightly run's forecasts, evaluated on every later run date in the feed."""
    monitor = ForecastMonitor(run_nightly_cycle(spark, data_dir))
    monitor.score_pending()
    return monitor.read()
