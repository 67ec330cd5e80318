"""Active items of an organisation with their sale prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources import snapshot

INACTIVE_STATUSES = ("OBSOLETE", "Inactive", "DISCONT'D")


def item_prices(items: DataFrame, prices: DataFrame, organization_id: int, as_of) -> DataFrame:
    """One row per active item of the organisation, with the price that holds on ``as_of``.

    ``items`` has item_id, organization_id, item_number, description, status and
    last_update_date; ``prices`` has item_id, price, start_date, end_date and
    last_update_date.  The latest start wins.  ``last_change`` is the latest change of the
    item and all its prices, and NULL for an item that never had one.
    """
    day = F.lit(as_of).cast("date")
    holds = (F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= day))
    per_item = prices.groupBy("item_id").agg(
        F.max_by(F.when(holds, F.col("price")), F.when(holds, F.struct("start_date", "last_update_date", "price"))).alias("sale_price"),
        F.max("last_update_date").alias("_price_change"))
    active = items.filter((F.col("organization_id") == organization_id) & ~F.col("status").isin(*INACTIVE_STATUSES))
    change = F.when(F.col("_price_change").isNotNull() & F.col("last_update_date").isNotNull(), F.greatest("_price_change", "last_update_date"))
    return active.join(per_item, "item_id", "left").select(
        "item_id", "item_number", "description", "status", "sale_price", change.alias("last_change"))


def publish_item_prices(items: DataFrame, prices: DataFrame, organization_id: int, as_of, snapshot_dir: str) -> int:
    """Publish the item prices as a full snapshot; readers keep the old one if this is empty or fails."""
    return snapshot.publish_snapshot(items.sparkSession, item_prices(items, prices, organization_id, as_of), snapshot_dir)
