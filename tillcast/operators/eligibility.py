"""Eligibility rules based on a shop's length of payment history and its warm-up period."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.timeline import SHOP_DAYS


@dataclass(frozen=True)
class HistoryRule:
    """Minimum history and warm-up thresholds, in days since a shop's first payment. Both are exclusive.

    When ``min_span`` exceeds ``warmup``, later payments determine whether an earlier day is eligible, which
    can introduce look-ahead bias in backtests.
    """

    min_span: int
    warmup: int

    def long_enough(self) -> Column:
        """Check whether ``last_date`` is more than ``min_span`` days after ``first_date``."""
        return F.datediff("last_date", "first_date") > self.min_span

    def warmed_up(self) -> Column:
        """Check whether ``event_date`` is more than ``warmup`` days after ``first_date``."""
        return F.datediff("event_date", "first_date") > self.warmup

    def admits(self) -> Column:
        """Check whether a day passes both thresholds."""
        return self.long_enough() & self.warmed_up()


STRICT_RULE = HistoryRule(min_span=15, warmup=15)
ZERO_FILLED_RULE = HistoryRule(min_span=120, warmup=90)


def payment_date(payments_col: str = "pay_events") -> Column:
    """Return ``event_date`` only where ``payments_col`` is not null, so views never affect a shop's span."""
    return F.when(F.col(payments_col).isNotNull(), F.col("event_date"))


def compute_payment_spans(daily_payments: DataFrame) -> DataFrame:
    """Return one row per shop with its ``first_date``, ``last_date`` and number of ``pay_days``."""
    return daily_payments.groupBy("shop_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count("*").alias("pay_days"),
    )


def with_payment_span(
    daily_counts: DataFrame, payments_col: str = "pay_events"
) -> DataFrame:
    """Add each shop's ``first_date`` and ``last_date`` over the days where ``payments_col`` is not null.

    Using a window avoids a join and shares a pass with any subsequent lags.
    """
    first_date, last_date = (
        agg_func(payment_date(payments_col)).over(SHOP_DAYS.whole)
        for agg_func in (F.min, F.max)
    )
    return daily_counts.withColumns({"first_date": first_date, "last_date": last_date})
