"""Data clustering for long histories, so that a batch reads only data close to its own keys and dates.

A zone encodes a date block and a key hash bucket as one number, used as the sort key of stored files. A batch's
zones become range predicates pushed down to the Parquet scan, so a late-arriving row reads a few pages of its
block rather than that block for every shop. A size-capped Bloom filter then prunes other keys before any shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.sizing import with_join_hint

BUCKETS = 256
# A filter with more ranges would be too long for the JVM to compile.
MAX_RANGES = 32
# Bloom filter size in 64-bit words, per zone and in total. Beyond the cap, distant zones share words.
_WORDS_PER_ZONE = 16
_MAX_WORDS = 1 << 20


@dataclass(frozen=True)
class Zoning:
    """Assigns rows to zones by hash-bucketing ``keys`` within blocks of ``block_days`` days."""

    keys: tuple[str, ...]
    block_days: int

    def block(self, day: Column | str) -> Column:
        """Return the index of the block containing the date."""
        return F.floor(F.unix_date(day) / self.block_days)

    def zone_in(self, block: Column) -> Column:
        """Return the zone for a row's keys in the given block."""
        return block * BUCKETS + F.pmod(
            F.xxhash64(*(F.col(key).cast("long") for key in self.keys)), F.lit(BUCKETS)
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Add a ``zone`` column derived from each row's keys and ``event_date``."""
        return df.withColumn("zone", self.zone_in(self.block("event_date")))

    def reach(
        self, df: DataFrame, start_date: Column, end_date: Column, *extra_cols: str
    ) -> DataFrame:
        """Explode each row's inclusive date range into zones, returning the keys, ``extra_cols`` and ``zone``."""
        blocks = F.explode(
            F.sequence(self.block(start_date), self.block(end_date))
        ).alias("block")
        exploded = df.select(*self.keys, *extra_cols, blocks)
        return exploded.select(
            *self.keys, *extra_cols, self.zone_in(F.col("block")).alias("zone")
        )

    def screened(self, history: DataFrame, reach: DataFrame) -> DataFrame:
        """Prefilter ``history`` with a Bloom filter of the keys and zones in ``reach``.

        False positives are possible, and rows with a null zone are always kept. The history is never shuffled,
        regardless of the size of ``reach``. Each zone has its own words in the filter, so a batch's high-volume
        days do not raise the false positive rate for days touched by only a few late-arriving rows.
        """
        key_hash = F.xxhash64("zone", *(F.col(key).cast("long") for key in self.keys))
        word_offset = F.col("zone") * _WORDS_PER_ZONE + F.pmod(
            key_hash, F.lit(_WORDS_PER_ZONE)
        )
        word_index = F.coalesce(F.pmod(word_offset, F.lit(_MAX_WORDS)), F.lit(-1))
        one = F.lit(1).cast("long")
        bitmask = F.lit(0).cast("long")
        for shift in (8, 16, 24):
            bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            bitmask = bitmask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
        bloom_filter = reach.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_set")
        )
        bloom_filter = bloom_filter.union(reach.sparkSession.sql("SELECT -1L, -1L"))
        might_contain = (word_index == F.col("_word")) & (
            bitmask.bitwiseAND(F.bitwise_not("_set")) == 0
        )
        return history.join(F.broadcast(bloom_filter), might_contain, "left_semi")

    def within(self, history: DataFrame, reach: DataFrame) -> DataFrame:
        """Return the rows of ``history`` whose keys and zone match a row in ``reach``."""
        candidates = self.screened(history.filter(build_zone_filter(reach)), reach)
        return candidates.join(
            with_join_hint(reach, reach.count()), [*self.keys, "zone"], "left_semi"
        )


def build_zone_filter(df: DataFrame) -> Column:
    """Build a pushdown predicate that matches at least every ``zone`` in ``df``.

    The distinct zones are collected to the driver; their number is bounded by the date range.
    """
    zones = df.select("zone").distinct().toArrow()["zone"].to_pylist()
    return F.expr(
        " OR ".join(
            f"(zone >= {low} AND zone <= {high})" for low, high in zone_ranges(zones)
        )
        or "false"
    )


def zone_ranges(zones: Iterable[int]) -> list[tuple[int, int]]:
    """Cover the zones with at most ``MAX_RANGES`` inclusive ranges, splitting at the widest gaps."""
    sorted_zones = sorted(zones)
    gaps = sorted(
        (gap for gap in pairwise(sorted_zones) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            *sorted_zones[:1],
            *(end for gap in gaps[: MAX_RANGES - 1] for end in gap),
            *sorted_zones[-1:],
        ]
    )
    return list(zip(bounds[::2], bounds[1::2]))
