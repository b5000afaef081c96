"""How products sell: listings, views, cart additions, purchases and revenue per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.functions.columns import ratio

COUNTED = (("list_views", "view_item_list"), ("views", "view_item"), ("cart_adds", "add_to_cart"), ("purchases", "purchase"))


def item_performance(raw: DataFrame) -> DataFrame:
    """One row per item found in any event of the nested export.

    An item counts once in an event, however often it is in the array and however many
    copies of the event there are. Revenue adds up price times quantity; of copies that
    differ, the one with the greatest sum for the item counts. Arrays are reduced to their
    distinct items row by row before anything is exchanged.
    """
    event_id = F.concat_ws("|", "user_pseudo_id", F.col("event_timestamp").cast("string"), "event_name")
    # A row without cookie has no event id and is an event of its own.
    event = F.when(F.col("user_pseudo_id").isNotNull(), event_id).otherwise(F.monotonically_increasing_id().cast("string"))
    named = F.array_distinct(F.transform(F.filter("items", lambda i: i["item_id"].isNotNull()), lambda i: F.struct(i["item_id"].alias("item_id"), i["item_name"].alias("item_name"))))
    rows = raw.where(F.size("items") > 0).select(event.alias("event"), "event_name", "items", F.explode(named).alias("i"))
    amount = lambda i: F.coalesce(i["price"] * i["quantity"], F.lit(0.0))
    own = F.aggregate("items", F.lit(0.0), lambda total, i: total + F.when(i["item_id"] == F.col("i.item_id"), amount(i)).otherwise(0.0))
    rows = rows.select("event", "event_name", "i.*", F.when(F.col("event_name") == "purchase", own).alias("revenue"))
    events = rows.groupBy("item_id", "event", "event_name").agg(F.max("item_name").alias("item_name"), F.max("revenue").alias("revenue"))
    items = events.groupBy("item_id").agg(
        F.max("item_name").alias("item_name"), *[F.count_if(F.col("event_name") == name).alias(out) for out, name in COUNTED],
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return items.withColumn("buy_rate", ratio(F.col("purchases"), F.col("views")))
