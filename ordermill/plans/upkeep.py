"""Keeping stored outputs current as new orders arrive, without a full rerun.

* :func:`append_totals` adds a batch of order totals to a stored table and
  refuses a batch whose keys are already stored or repeat within it.
* :func:`upsert_totals` replaces or inserts the totals of re-sent and new
  orders; other stored rows are carried over unchanged.
* :func:`upsert_daily` recomputes only the days touched by a batch.

Each change is published as a new version of the stored table, so readers
see the table before or after the change, never half of it. The key checks
are semi joins against the stored keys: one shuffle on the key. Colliding keys
are written to a table of their own, so a refusal can name all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.parts import dealt_by
from ordermill.operators import totals
from ordermill.plans import batch
from ordermill.sources.store import TableStore
from ordermill.sources.tables import output_root

P = batch.BatchParams()

# Cut-offs that split the order tables into a stored part and a later batch.
APPEND_CUTOFF = dt.datetime(2024, 7, 1)
STORED_UNTIL = dt.datetime(2024, 12, 1)
RESENT_FROM = dt.datetime(2024, 11, 15)


class KeyCollision(ValueError):
    """An append batch holds keys that are already stored or repeat within it."""

    def __init__(self, table: str, stored: int, repeated: int, location: str):
        self.stored, self.repeated, self.location = stored, repeated, location
        super().__init__(
            f"append to {table} refused: {stored} keys already stored, {repeated} keys "
            f"repeated in the batch; all of them are listed in {location}")


def append_totals(store: TableStore, group: str, new_rows: DataFrame,
                  key: str = "order_id") -> int:
    """Append ``new_rows`` to the stored table of ``group`` and return its new size.

    The batch is written to an unpublished folder first and checked from there, so its
    plan runs once; on a collision nothing is published. If another writer changes the
    table meanwhile, the batch is checked against what was added before it is published.
    """
    folders = store.write_version(group, {group: new_rows})
    keys = store.read_version(group, folders)[group].select(key)
    repeated = keys.groupBy(key).count().where("count > 1").select(key, F.lit("repeated").alias("reason"))
    checked: set[str] = set()

    def refuse_collisions(stored: list[str]) -> None:
        bad, new = repeated, [part for part in stored if part not in checked]
        if new:
            held = store.read_version(group, {group: new})[group].select(key)
            bad = bad.unionByName(keys.join(held, key, "left_semi").distinct()
                                  .withColumn("reason", F.lit("stored")))
        elif checked:
            return
        refused = f"{group}_refused_keys"
        listed = store.write_version(refused, {refused: bad})
        counts = {r["reason"]: r["count"] for r in
                  store.read_version(refused, listed)[refused].groupBy("reason").count().collect()}
        if counts:
            raise KeyCollision(group, counts.get("stored", 0), counts.get("repeated", 0),
                               f"{store.location(refused)}/{listed[refused][0]}")
        checked.update(stored)

    store.add_folders(group, group, folders[group], check=refuse_collisions)
    return store.read(group).count()


def upsert_totals(stored: DataFrame, batch_orders: DataFrame, items: DataFrame,
                  tax_rate=P.tax_rate) -> DataFrame:
    """Stored totals with every batch order that has lines recomputed from all its lines."""
    fresh = totals.order_totals(batch_orders, items, tax_rate)
    kept = stored.join(fresh.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(fresh)


def upsert_daily(stored: DataFrame, stored_orders: DataFrame, batch_orders: DataFrame,
                 items: DataFrame, excluded_status: str = P.excluded_status,
                 tax_rate=P.tax_rate) -> DataFrame:
    """Stored daily rows with every day that a batch order is or was on recomputed.

    A touched day is rebuilt from all orders of that day; of an order that is
    sent again, the batch's copy counts; the day's old row is replaced, or
    dropped when the rebuilt day has no order with totals.
    """
    resent = stored_orders.join(batch_orders.select("id"), "id", "left_semi")
    touched = (batch_orders.select("created_at").unionByName(resent.select("created_at"))
               .select(F.to_date("created_at").alias("date")).distinct())
    unchanged = stored_orders.join(batch_orders.select("id"), "id", "left_anti")
    orders = unchanged.unionByName(batch_orders.dropDuplicates(["id"]))
    day_orders = orders.join(touched, F.to_date("created_at").eqNullSafe(touched["date"]), "left_semi")
    day_items = items.join(day_orders.select(F.col("id").alias("order_id")), "order_id",
                           "left_semi")
    day_totals = totals.order_totals(day_orders, day_items, tax_rate)
    fresh = totals.daily_summary(day_orders, day_totals, excluded_status)
    kept = stored.join(touched, stored["date"].eqNullSafe(touched["date"]), "left_anti")
    return kept.unionByName(fresh)


# -- jobs over a folder of input tables -----------------------------------------

def _before(col: str, cutoff: dt.datetime):
    return F.col(col) < F.lit(cutoff).cast("timestamp_ntz")


def _upkeep_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, output_root(spark, "upkeep"))


def append_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store totals of orders before July 2024, append the rest, return the row count."""
    t = batch.order_inputs(spark, source_dir)
    orders, items = t["order_headers"], dealt_by(t["order_items"], "order_id")
    early = _before("created_at", APPEND_CUTOFF)
    store = _upkeep_store(spark)
    store.publish("order_totals", {"order_totals": totals.order_totals(
        orders.where(early), items, P.tax_rate)}, {"source": source_dir})
    later = orders.where(~F.coalesce(early, F.lit(False)))
    n = append_totals(store, "order_totals", totals.order_totals(later, items, P.tax_rate))
    return spark.createDataFrame([(n,)], "row_count bigint")


def refresh_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored totals upserted with re-sent and new orders; equals a full recomputation."""
    t = batch.order_inputs(spark, source_dir)
    orders, items = t["order_headers"], dealt_by(t["order_items"], "order_id")
    stored_orders = orders.where(F.coalesce(_before("created_at", STORED_UNTIL), F.lit(True)))
    batch_orders = orders.where(~F.coalesce(_before("created_at", RESENT_FROM), F.lit(True)))
    store = _upkeep_store(spark)
    store.publish("refreshed_totals", {"refreshed_totals": totals.order_totals(
        stored_orders, items, P.tax_rate)}, {"source": source_dir})
    merged = upsert_totals(store.read("refreshed_totals"), batch_orders, items)
    store.publish("refreshed_totals", {"refreshed_totals": merged}, {"source": source_dir})
    return store.read("refreshed_totals")


def refresh_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored daily summary upserted with a batch of orders; equals a full recomputation."""
    t = batch.order_inputs(spark, source_dir)
    orders, items = t["order_headers"], dealt_by(t["order_items"], "order_id")
    stored_orders = orders.where(F.coalesce(_before("created_at", STORED_UNTIL), F.lit(True)))
    batch_orders = orders.where(~F.coalesce(_before("created_at", RESENT_FROM), F.lit(True)))
    store = _upkeep_store(spark)
    first = totals.daily_summary(stored_orders,
                                 totals.order_totals(stored_orders, items, P.tax_rate))
    store.publish("refreshed_daily", {"refreshed_daily": first}, {"source": source_dir})
    merged = upsert_daily(store.read("refreshed_daily"), stored_orders, batch_orders, items)
    store.publish("refreshed_daily", {"refreshed_daily": merged}, {"source": source_dir})
    return store.read("refreshed_daily")
