"""What held at a past moment: intervals from a log of changes, and counts per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def status_history(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Each status of each order: order_id, status, valid_from and valid_until.

    A status from the snapshot ``orders`` has no valid_from, and the last one no valid_until.
    Records of one order in the same second take effect in the order of their ids, so only
    the last of them holds for any time. Copies of a record count once.
    """
    records = log.where(F.col("order_id").isNotNull()).dropDuplicates(["id"]).select(
        "order_id", "status", F.col("arrived_at").alias("valid_from"), "id")
    first = orders.select(F.col("id").alias("order_id"), "status")
    following = Window.partitionBy("order_id").orderBy(F.col("valid_from").asc_nulls_first(), "id")
    return (records.unionByName(first, allowMissingColumns=True)
            .withColumn("valid_until", F.lead("valid_from").over(following)).drop("id")
            .where("valid_from is null or valid_until is null or valid_from < valid_until"))


def standing_by_day(history: DataFrame, first_day, last_day) -> DataFrame:
    """Orders standing in each status at the end of every UTC day: date, status and orders.

    Only the days on which orders enter or leave a status are counted, so the work doesn't
    grow with how long an order stands in it.
    """
    enters = history.select("status", F.greatest(F.to_date("valid_from"), F.lit(first_day)).alias("date"),
                            F.lit(1).alias("step"))
    leaves = history.where("valid_until is not null").select(
        "status", F.to_date("valid_until").alias("date"), F.lit(-1).alias("step"))
    steps = enters.union(leaves).groupBy("status", "date").agg(F.sum("step").alias("step"))
    by_day = Window.partitionBy("status").orderBy("date")  # a row per day at most
    next_change = F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), F.lit(last_day))
    return (steps.select("status", "date", F.sum("step").over(by_day).alias("orders"), next_change.alias("until"))
            .where("orders > 0")
            .select(F.explode(F.sequence("date", "until")).alias("date"), "status", "orders"))
