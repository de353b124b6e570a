"""Sales figures over many days: percentiles of any period, unusual days, products bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import EXCLUDED_STATUS, is_live
from ordermill.sources.schemas import REVENUE, TOTAL
from ordermill.sources.shared import saved

# Values kept at each level of a sketch; ranks then err by about 0.1%.
SKETCH_SIZE = 4096
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
STEPS = 100_000  # totals have five decimals, so this many steps a unit make them whole


def daily_sketches(orders: DataFrame, totals: DataFrame, excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    """Per UTC day, a quantile sketch of the totals of its live orders: date and sketch.

    A sketch has a bounded size, and sketches of many days merge into that of the period.
    """
    days = orders.where(is_live(F.col("status"), excluded_status) & F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), F.to_date("created_at").alias("date"))
    values = totals.where(F.col("total").isNotNull()).select("order_id", (F.col("total") * STEPS).cast("bigint").alias("value"))
    return days.join(values, "order_id").groupBy("date").agg(
        F.kll_sketch_agg_bigint("value", SKETCH_SIZE).alias("sketch"))


def period_percentiles(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Percentiles of each period (period_start to period_end, both included) from the days' sketches.

    Periods without any value give no row.
    """
    inside = (F.col("date") >= F.col("period_start")) & (F.col("date") <= F.col("period_end"))
    merged = sketches.join(F.broadcast(periods), inside).groupBy("period_start", "period_end").agg(
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    value = lambda p: (F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).cast("decimal(20,0)") / STEPS).cast(TOTAL)
    return merged.select("period_start", "period_end", F.kll_sketch_get_n_bigint("sketch").alias("order_count"),
                         *[value(p).alias(name) for name, p in PERCENTILES.items()])


def unusual_days(daily: DataFrame, weeks: int = 9, times: int = 5) -> DataFrame:
    """Days whose revenue is far from the usual one: date, the other columns of ``daily``, expected and spread.

    ``daily`` holds date, category and revenue. A day without a row counts as zero, from the
    first to the last day of all. What is usual is the median of the same weekday in the
    ``weeks`` weeks before (an odd number), and the spread is the median distance from it.
    """
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return daily.select("*", F.col("revenue").alias("expected"), F.col("revenue").alias("spread"))
    every_day = daily.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"), F.lit(0).cast(REVENUE).alias("revenue"))
    filled = every_day.unionByName(daily.select("category", "date", F.col("revenue").cast(REVENUE))).groupBy(
        "category", "date").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"))
    before = (Window.partitionBy("category", F.weekday("date")).orderBy("date").rowsBetween(-weeks, -1))
    median = lambda values: F.get(F.array_sort(values), F.lit(weeks // 2))
    return (filled.withColumn("_before", F.collect_list("revenue").over(before))
            .where(F.size("_before") == weeks)
            .withColumn("expected", median(F.col("_before")))
            .withColumn("spread", median(F.transform(
                "_before", lambda v: F.abs(v - F.col("expected")).cast(REVENUE))))
            .where(F.abs(F.col("revenue") - F.col("expected")) > F.col("spread") * times)
            .select("date", "category", "revenue", "expected", "spread"))


def _one_more(baskets: DataFrame) -> DataFrame:
    """From every two sets in a basket that differ in their last product, the set of both: order_id, items and next."""
    each = baskets.select("order_id", "items", "following", F.posexplode("following").alias("_at", "_item"))
    return each.select("order_id", F.array_append("items", F.col("_item")).alias("items"),
                       F.explode(F.slice("following", F.col("_at") + 2, F.size("following"))).alias("next"))


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """Every set of products that at least ``least`` baskets (order_id, items) hold: items, ascending, and freq.

    Sets grow by one product a step, and only within baskets that hold two frequent sets which differ
    in their last product. Sets and baskets stay rows that Spark can spill, however many there are.
    """
    held = baskets.select("order_id", F.array().cast("array<bigint>").alias("items"), F.explode("items").alias("next"))
    # Few bytes of baskets make many sets, so they are spread over a given number of tasks.
    tasks, found = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), []
    while True:
        frequent = saved(held.groupBy("items", "next").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= least))
        found.append(frequent.select(F.array_append("items", F.col("next")).alias("items"), "freq"))
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        following = F.sort_array(F.collect_list("next")).alias("following")
        held = _one_more(saved(held.join(frequent, ["items", "next"], "left_semi").repartition(tasks, "order_id")
                               .groupBy("order_id", "items").agg(following).where(F.size("following") > 1)))


def bought_together(clean: DataFrame, least: int = 20, excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    """Every set of two or more products that at least ``least`` live orders hold: product_ids,
    order_count and lift, how many times more often than if products were bought independently.
    """
    baskets = (clean.where(is_live(F.col("order_status"), excluded_status) & F.col("product_id").isNotNull())
               .groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    baskets = saved(baskets)
    orders = baskets.count()
    if orders == 0:
        return clean.sparkSession.createDataFrame([], "product_ids array<bigint>, order_count bigint, lift double")
    sets = frequent_sets(baskets, least)
    alone = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("product_id"), (F.col("freq") / orders).alias("share"))
    chance = F.aggregate(F.sort_array(F.collect_list("share")), F.lit(1.0), lambda a, b: a * b)
    several = sets.where(F.size("items") > 1).select(F.col("items").alias("product_ids"), F.col("freq").alias("order_count"))
    return (several.select("*", F.explode("product_ids").alias("product_id")).join(alone, "product_id")
            .groupBy("product_ids", "order_count").agg(chance.alias("chance"))
            .select("product_ids", "order_count", (F.col("order_count") / orders / F.col("chance")).alias("lift")))
