"""Lag columns for sparse time series. Lag k is the value exactly k time steps earlier, not k rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.timeline import SHOP_DAYS, Timeline

MISSING_POLICIES = ("drop", "zero", "null")


def lag_names(value_cols: Iterable[str], offsets: Sequence[int]) -> list[str]:
    """Return the names of the columns that ``with_lags`` adds, in order."""
    return [f"{col}_{offset}" for col in value_cols for offset in offsets]


def with_lags(
    series: DataFrame,
    value_cols: Sequence[str],
    offsets: Sequence[int],
    missing: str,
    timeline: Timeline = SHOP_DAYS,
) -> DataFrame:
    """Add ``<column>_<offset>`` for every value column and offset, in a single window pass.

    A lag is missing if its time step has no row or a null value. The ``missing`` policy determines whether
    to ``drop`` the row or fill the lag with ``zero`` or ``null``. Apply filters after this call, not before,
    so that the excluded rows still provide lag values.
    """
    if missing not in MISSING_POLICIES:
        raise ValueError(
            f"missing must be one of {', '.join(MISSING_POLICIES)}, not {missing!r}"
        )
    if not offsets or min(offsets) < 1 or len(set(offsets)) < len(offsets):
        raise ValueError("offsets must be distinct positive numbers")
    lag_cols = lag_names(value_cols, offsets)
    lag_specs = [(col, offset) for col in value_cols for offset in offsets]
    all_lags_present = " AND ".join(f"`{name}` IS NOT NULL" for name in lag_cols)
    max_lag = max(offsets)

    if missing == "drop" and max_lag == len(offsets):
        # Only rows with a contiguous history are kept, and for those k rows back is k steps back.
        # Row offsets cost about half as much as range frames.
        lags = {
            name: timeline.over(f"lag(`{col}`, {k})")
            for name, (col, k) in zip(lag_cols, lag_specs)
        }
        is_contiguous = (
            timeline.over(f"lag(`{timeline.time}`, {max_lag})")
            == F.col(timeline.time) - max_lag
        )
        lagged = series.withColumns({**lags, "_unbroken": is_contiguous})
        return lagged.filter(f"_unbroken AND {all_lags_present}").drop("_unbroken")

    lagged = series.withColumns(
        {name: timeline.at(col, -k) for name, (col, k) in zip(lag_cols, lag_specs)}
    )
    if missing == "drop":
        return lagged.filter(all_lags_present)
    return lagged.fillna(0, lag_cols) if missing == "zero" else lagged
