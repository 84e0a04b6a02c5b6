"""Statistics over a fixed number of daily counts, where zero counts may be omitted from the input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_padded_median(values_desc: Column, size: int) -> Column:
    """Return the median of a descending array of non-negative values, zero-padded to ``size`` elements."""
    lower, upper = (
        F.coalesce(F.get(values_desc, index), F.lit(0))
        for index in (size // 2, (size - 1) // 2)
    )
    return (lower + upper) / 2


def population_std(
    total: Column, sum_squares: Column, max_count: Column, size: int
) -> Column:
    """Compute the population standard deviation of ``size`` counts from their sum, sum of squares and maximum.

    A constant series is detected with integer arithmetic, so it returns exactly 0 even for large counts.
    """
    scaled_variance = F.greatest(
        size * sum_squares - total.cast("double") * total, F.lit(0.0)
    )
    return F.when(max_count * size == total, 0.0).otherwise(
        F.sqrt(scaled_variance) / size
    )
