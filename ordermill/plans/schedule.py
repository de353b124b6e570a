"""A series of batch runs as a scheduler starts them, with a log of how each ended."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import batch, seeding
from ordermill.plans.audit import WriteRejected, fail_if_rejected
from ordermill.sources.store import TableStore
from ordermill.sources.tables import output_root

RUN_LOG_SCHEMA = "run int, outcome string, order_totals_rows bigint, violations bigint"
SMALL_RUN = seeding.SeedParams(orders=50, customers=10, products=20)


def run_outcome(store: TableStore, run: Callable[[], DataFrame]) -> tuple[str, int, int]:
    """How ``run`` ended, the order totals then stored, and the violations that blocked it.

    A refused or rejected run is logged; any other error goes to the caller.
    """
    outcome, violations = "committed", 0
    try:
        fail_if_rejected(store, run())
    except batch.StagingExists:
        outcome = "refused"
    except WriteRejected as error:
        outcome, violations = "rejected", sum(v["violations"] for v in error.violations)
    return outcome, store.read("order_totals").count(), violations


def scheduled_batch_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed and run a small batch twice in one place, a full-sized one, and the given tables."""
    series = output_root(spark, "scheduled", uuid.uuid4().hex)
    small, full, given = (f"{series}/{name}" for name in ("small", "full", "given"))

    def seeded(root: str, params: seeding.SeedParams = seeding.S):
        return (seeding.seeded_batch_store(spark, root),
                lambda: seeding.seed_and_run_batch(spark, source_dir, params, root=root, mode="refuse"))

    runs = [seeded(small, SMALL_RUN), seeded(small, SMALL_RUN), seeded(full),
            (batch.batch_store(spark, given),
             lambda: batch.run_order_batch(spark, source_dir, out_root=given))]
    return spark.createDataFrame(
        [(number, *run_outcome(store, run)) for number, (store, run) in enumerate(runs, start=1)],
        RUN_LOG_SCHEMA)
