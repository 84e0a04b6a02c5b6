"""Joins with the shop dimension, which may have duplicate or missing shops.

The dimension grows with the data, so no join here forces a broadcast: Spark broadcasts it below the
session's auto-broadcast threshold and shuffles it otherwise. Callers aggregate events to counts first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.schemas import SHOP_ATTRIBUTES


def join_shop_attributes(facts: DataFrame, shops: DataFrame) -> DataFrame:
    """Inner join the shop attributes. Unmatched facts are dropped, and duplicate shops fan out their facts."""
    return facts.join(shops.select("shop_id", *SHOP_ATTRIBUTES), "shop_id")


def get_group_memberships(shops: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct combinations of non-null ``shop_id`` and ``group_cols``."""
    return shops.filter("shop_id IS NOT NULL").select("shop_id", *group_cols).distinct()


def deduplicate_shops(shops: DataFrame) -> DataFrame:
    """Keep one whole row per shop, chosen deterministically regardless of input order."""
    deduplicated = shops.groupBy("shop_id").agg(
        F.max(F.struct(*SHOP_ATTRIBUTES)).alias("row")
    )
    return deduplicated.filter("shop_id IS NOT NULL").select("shop_id", "row.*")


def get_latest_revisions(revisions: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest revision per shop, or per shop and ``group_cols`` if given.

    Ties are broken by the highest ``revision_id``. Revisions with a null ``shop_id`` or ``revised_at`` are
    ignored. Unlike a ranking window, the aggregate reduces a heavily revised shop's rows before the shuffle.
    """
    revision = F.struct("revised_at", "revision_id", "is_deleted", *SHOP_ATTRIBUTES)
    valid_revisions = revisions.filter("shop_id IS NOT NULL AND revised_at IS NOT NULL")
    latest = valid_revisions.groupBy("shop_id", *group_cols).agg(
        F.max(revision).alias("revision")
    )
    return latest.select("shop_id", *group_cols, "revision.*")
