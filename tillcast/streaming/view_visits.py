"""Sessionization of page views into visits, so that reloads do not inflate counts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import hour_number, interval
from tillcast.operators.counts import filter_countable_events
from tillcast.operators.sequences import with_session_start
from tillcast.operators.sizing import BROADCAST_ROWS
from tillcast.operators.zones import Zoning, build_zone_filter
from tillcast.sources.batch_tables import UpsertTable
from tillcast.streaming.job import StreamJob

MAX_GAP = timedelta(minutes=30)

_VISITOR_KEY = ["shop_id", "user_id"]
_ZONING = Zoning(tuple(_VISITOR_KEY), block_days=1)
# A visit's start determines its zone. The few visits longer than this have a null zone and are read by every batch.
_LONG_VISIT_THRESHOLD = timedelta(hours=4)


class ViewVisitsStream(StreamJob):
    """Maintain one row per visit: an account's views of a shop, with gaps of at most 30 minutes.

    A late view can change a visit's start or merge two visits. Superseded rows are
    overwritten with a tombstone (a count of 0) and filtered out on read.
    """

    sources = ("user_view",)
    columns = ("shop_id", "user_id", "timestamp")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark,
            f"{folder}/visits",
            "shop_id bigint, user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz,"
            " view_events bigint, zone bigint",
            [*_VISITOR_KEY, "visit_start"],
            sort_by=["zone"],
        )

    def absorb(self, batch_id: str, batch_df: DataFrame) -> None:
        views = filter_countable_events(batch_df.filter("user_id IS NOT NULL"))
        # Views in one half-hour bucket belong to one visit, so pre-aggregating caps a crawler at 48 rows per shop and day.
        half_hour_bucket = hour_number().alias("hour"), (
            F.minute("timestamp") < 30
        ).alias("half")
        partial_visits = views.groupBy(*_VISITOR_KEY, *half_hour_bucket).agg(
            F.min("timestamp").alias("visit_start"),
            F.max("timestamp").alias("visit_end"),
            F.count("*").alias("view_events"),
        )
        partial_visits = partial_visits.drop("hour", "half")
        first_day = (
            F.col("timestamp") - interval(_LONG_VISIT_THRESHOLD + MAX_GAP)
        ).cast("date")
        last_day = (F.col("timestamp") + interval(MAX_GAP)).cast("date")
        lookup_zones = _ZONING.reach(views, first_day, last_day)
        # A row's visit_end never decreases, so these filters cannot return a stale version without its replacement.
        # Visits that match but are not near a new view remain unchanged and are not rewritten.
        scan_filter = build_zone_filter(lookup_zones) | F.col("zone").isNull()
        # Filtering by exact visitor keys is only worthwhile when they are small enough to broadcast.
        visitor_keys = (
            views.select(_VISITOR_KEY) if batch_df.count() <= BROADCAST_ROWS else None
        )
        prefilter = partial(_ZONING.screened, reach=lookup_zones)
        stored_visits = _drop_tombstones(
            self.table.read(
                scan_filter, among=visitor_keys, screen=prefilter, before=batch_id
            )
        )

        is_short = F.col("visit_end") - F.col("visit_start") <= interval(
            _LONG_VISIT_THRESHOLD
        )
        zone = F.when(
            is_short, _ZONING.zone_in(_ZONING.block(F.col("visit_start").cast("date")))
        )
        self.table.apply(
            batch_id,
            _compute_visit_upserts(partial_visits, stored_visits).withColumn(
                "zone", zone
            ),
        )

    def read(self) -> DataFrame:
        return _drop_tombstones(self.table.read())


def _drop_tombstones(stored_visits: DataFrame) -> DataFrame:
    return stored_visits.filter("view_events > 0").drop("zone")


def _compute_visit_upserts(
    partial_visits: DataFrame, stored_visits: DataFrame
) -> DataFrame:
    """Return the visits created or extended by ``partial_visits``, plus a tombstone for each superseded visit."""
    spans = partial_visits.withColumn("is_new", F.lit(True)).unionByName(
        stored_visits.withColumn("is_new", F.lit(False))
    )
    sessionized = with_session_start(
        spans, _VISITOR_KEY, "visit_start", "visit_end", MAX_GAP
    )
    start_times = F.expr(
        "IF(is_new OR visit_start = spell_start, array(spell_start), array(spell_start, visit_start))"
    )
    return (
        sessionized.withColumn("start", F.explode(start_times))
        .groupBy(*_VISITOR_KEY, F.col("start").alias("visit_start"))
        .agg(
            F.max("visit_end").alias("visit_end"),
            F.expr("sum(IF(start = spell_start, view_events, 0)) AS view_events"),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter("is_new OR view_events = 0")
    )


def stream_view_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the view log as a stream and return each visit's start time, end time and view count."""
    return ViewVisitsStream.replay(spark, data_dir)


STREAM_VIEW_VISITS_SQL = """
WITH marked AS (
    SELECT *, "timestamp" > lag("timestamp") OVER (PARTITION BY shop_id, user_id ORDER BY "timestamp")
        + INTERVAL 30 MINUTES AS after_gap
    FROM user_view WHERE shop_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
), numbered AS (
    SELECT *, sum((after_gap IS TRUE)::INTEGER) OVER (PARTITION BY shop_id, user_id ORDER BY "timestamp") AS visit
    FROM marked
)
SELECT shop_id, user_id, min("timestamp") AS visit_start, max("timestamp") AS visit_end, count(*) AS view_events
FROM numbered GROUP BY shop_id, user_id, visit
"""
