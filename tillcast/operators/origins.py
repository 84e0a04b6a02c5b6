"""Weekly rolling forecast origins, each with the daily counts before and after it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.wide import sum_sql
from tillcast.operators.eligibility import STRICT_RULE
from tillcast.operators.timeline import Timeline, fill_gaps

_SHOP_WEEKS = Timeline(("shop_id",), "week")


def build_weekly_origins(
    events: DataFrame,
    logs: Sequence[str],
    origin: date,
    weeks_back: int,
    weeks_ahead: int,
) -> DataFrame:
    """Build one row per shop and forecast origin, at weekly intervals aligned to ``origin``.

    A shop's origins run from the end of its warm-up to the week after its last event. For each of the
    unioned ``logs``, ``<log>_past[k]`` is the count ``k`` days before the origin, and ``pay_next[k]`` is
    the payment count ``k + 1`` days after it. ``first_date`` and ``last_date`` span the shop's payments.
    Events are aggregated directly by week, so the window processes one row per week instead of seven.
    """
    bucketed = events.withColumn(
        "offset", F.datediff("event_date", F.lit(origin)) - 1
    ).withColumns(
        {
            "week": F.expr("int(floor(offset / 7)) + 1"),
            "slot": F.pmod("offset", F.lit(7)),
        }
    )
    count_exprs = {
        f"{log}_{day}": f"count_if(slot = {day} AND log_name = '{log}')"
        for log in logs
        for day in range(7)
    }
    payment_date = F.when(F.col("log_name") == "pay", F.col("event_date"))
    weekly_counts = bucketed.groupBy("shop_id", "week").agg(
        F.min(F.min(payment_date)).over(_SHOP_WEEKS.whole).alias("first_date"),
        F.max(F.max(payment_date)).over(_SHOP_WEEKS.whole).alias("last_date"),
        *(
            F.expr(f"{count_expr} AS {name}")
            for name, count_expr in count_exprs.items()
        ),
    )
    filled = fill_gaps(
        weekly_counts, list(count_exprs), _SHOP_WEEKS, until=F.col("week") + 1
    ).withColumns({log: F.array(*(f"{log}_{day}" for day in range(7))) for log in logs})
    origins = filled.select(
        "shop_id",
        F.date_add(F.lit(origin), F.col("week") * 7).alias("origin"),
        "first_date",
        "last_date",
        *(
            F.reverse(_concat_weeks(log, range(1 - weeks_back, 1))).alias(f"{log}_past")
            for log in logs
        ),
        _concat_weeks("pay", range(1, weeks_ahead + 1)).alias("pay_next"),
    )
    return origins.filter(F.datediff("origin", "first_date") > STRICT_RULE.warmup)


def trailing_sum_sql(log: str, days: int, offset: int = 0) -> str:
    """Build SQL that sums a log's counts over the ``days`` days ending ``offset`` days before the origin."""
    return sum_sql(f"{log}_past[{lag}]" for lag in range(offset, offset + days))


def trailing_mean_sql(log: str, days: int, offset: int = 0) -> str:
    """Build SQL for the daily mean of ``trailing_sum_sql``, dividing only by days since the shop's first payment."""
    return f"{trailing_sum_sql(log, days, offset)} / least({days}, datediff(origin, first_date) + 1 - {offset})"


def _concat_weeks(log: str, week_offsets: Sequence[int]) -> Column:
    return F.concat(
        *(
            _SHOP_WEEKS.over(f"lead({log}, {offset}, array_repeat(0L, 7))")
            for offset in week_offsets
        )
    )
