"""Apply upserts and deletes to the stored shop dimension, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.dimension import get_latest_revisions
from tillcast.plans import shared_sql as sql
from tillcast.sources.batch_tables import UpsertTable
from tillcast.sources.folders import scratch_folder
from tillcast.sources.readers import read_shops, read_table
from tillcast.sources.schemas import SCHEMAS, SHOP_ATTRIBUTES


class ShopDimension:
    """The stored shop dimension.

    Each revised shop keeps the timestamp and id of its latest revision, and deletes are kept as tombstones,
    so a late-arriving older revision cannot overwrite a shop or restore a deleted one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, SCHEMAS["shop_revisions"], ["shop_id"])

    def load_shops(self, shops: DataFrame) -> None:
        """Load the distinct rows of ``shop_info`` as the initial snapshot, unless the table already has a batch."""
        if not self.table.batches:
            initial_shops = (
                shops.filter("shop_id IS NOT NULL")
                .distinct()
                .withColumn("is_deleted", F.lit(False))
            )
            self.table.apply("shop_info", initial_shops.to(self.table.schema))

    def revise(self, revisions: DataFrame) -> DataFrame:
        """Upsert each shop's latest revision if it is newer than the stored one, and return the upserted rows."""
        version = F.struct("revised_at", "revision_id")
        stored_versions = self.table.read(F.col("revision_id").isNotNull()).select(
            "shop_id", version.alias("stored")
        )
        candidates = get_latest_revisions(revisions).join(
            stored_versions, "shop_id", "left"
        )
        newer_revisions = candidates.filter(
            F.col("stored").isNull() | (version > F.col("stored"))
        ).to(self.table.schema)
        if newer_revisions.isEmpty():
            return newer_revisions.limit(0)
        return self.table.apply(f"revisions-{len(self.table.batches)}", newer_revisions)

    def read(self) -> DataFrame:
        """Return non-deleted shops in the ``shop_info`` schema, plus each row's ``revision_id``."""
        return (
            self.table.read()
            .filter("NOT is_deleted")
            .select("shop_id", *SHOP_ATTRIBUTES, "revision_id")
        )


def shop_info_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop dimension, apply all ``shop_revisions`` and return the result."""
    dimension = ShopDimension(spark, scratch_folder(spark, "shop-dimension"))
    dimension.load_shops(read_shops(spark, data_dir))
    dimension.revise(read_table(spark, data_dir, "shop_revisions"))
    return dimension.read()


SHOP_INFO_UPSERT_SQL = f"""
WITH winners AS (
    FROM shop_revisions WHERE shop_id IS NOT NULL AND revised_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT shop_id, {sql.ATTRIBUTES}, revision_id FROM winners WHERE NOT is_deleted
UNION
SELECT shop_id, {sql.ATTRIBUTES}, NULL FROM shop_info ANTI JOIN winners USING (shop_id) WHERE shop_id IS NOT NULL
"""
