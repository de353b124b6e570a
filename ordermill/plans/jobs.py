"""Jobs over a folder of input tables, each taking ``(spark, source_dir)``.

These are the entry points a scheduler calls. Each reads the input tables
with their declared schemas, runs one step of the order model and returns
its result as a DataFrame. Steps whose output is a stored table publish it
under the session's output location and return the published table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import checks, constraints, staging, totals
from ordermill.plans import batch
from ordermill.sources.schemas import INPUT_TABLES
from ordermill.sources.tables import output_root, read_inputs

P = batch.BatchParams()


def _publish(spark: SparkSession, group: str, df: DataFrame, source_dir: str) -> DataFrame:
    store = batch.batch_store(spark)
    store.publish(group, {group: df}, {"source": source_dir, **P.as_meta()})
    return store.read(group)


# -- totals and the daily summary ----------------------------------------------

def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order with lines: line count, subtotal, tax and total; published."""
    t = batch.order_inputs(spark, source_dir)
    return _publish(spark, "order_totals",
                    totals.order_totals(t["order_headers"], t["order_items"]), source_dir)


def daily_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day of live orders with totals: count, revenue and mean; published."""
    t = batch.order_inputs(spark, source_dir)
    ot = totals.order_totals(t["order_headers"], t["order_items"])
    return _publish(spark, "daily_order_summary",
                    totals.daily_summary(t["order_headers"], ot), source_dir)


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and product category: lines, units and taxed revenue of live orders."""
    t = read_inputs(spark, source_dir, ("products", "order_headers", "order_items"))
    return totals.category_revenue(t["order_headers"], t["order_items"], t["products"])


# -- staging steps --------------------------------------------------------------

def staging_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    t = batch.order_inputs(spark, source_dir)
    return staging.staging_raw(t["order_headers"], t["order_items"], P.load_ts)


def flag_invalid_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.flag_invalid(staging_raw(spark, source_dir))


def staging_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.staging_clean(batch.order_tables(spark, source_dir, P)["staging_raw"])


def reporting_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporting rows from the unnumbered clean lines; no staging id is needed."""
    t = batch.order_inputs(spark, source_dir)
    ot = totals.order_totals(t["order_headers"], t["order_items"], P.tax_rate)
    flagged = staging.flag_invalid(
        staging.flatten_lines(t["order_headers"], t["order_items"], P.load_ts))
    return staging.reporting_orders(staging.clean_lines(flagged), t["customers"], ot,
                                    P.excluded_status)


def stage_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage, publish all three tables or none, and return the counts."""
    return batch.stage_order_lines(spark, source_dir, params=P).to_frame(spark)


def rerun_stage_order_lines(spark: SparkSession, source_dir: str, mode: str = "refuse",
                            out_root: str | None = None) -> DataFrame:
    """Stage where staging may have run before: refuse by default, or replace the stored tables.

    Without ``out_root`` the tables go to a new location of their own.
    """
    root = out_root or output_root(spark, "staging_runs", uuid.uuid4().hex)
    return batch.stage_order_lines(spark, source_dir, params=P, mode=mode, out_root=root).to_frame(spark)


def audited_write_stage_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The violations that block the staging write; empty when it was published."""
    result = batch.stage_order_lines(spark, source_dir, params=P)
    rows = [(v["table_name"], v["constraint"], v["column_name"], v["violations"])
            for v in result.violations]
    return spark.createDataFrame(
        rows, "table_name string, constraint string, column_name string, violations bigint")


def quarantined_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines flagged invalid with the rules they break, published as their own table."""
    return _publish(spark, "quarantined_lines",
                    staging.quarantined_lines(flag_invalid_lines(spark, source_dir)), source_dir)


def invalid_lines_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.invalid_lines_by_rule(batch.order_tables(spark, source_dir, P)["staging_raw"])


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = batch.order_inputs(spark, source_dir)
    return staging.orders_without_lines(t["order_headers"], t["order_items"])


def orders_only_invalid_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = batch.order_tables(spark, source_dir, P)
    return staging.orders_only_invalid_lines(t["staging_raw"], t["order_headers"])


def reported_vs_clean_line_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = batch.order_tables(spark, source_dir, P)
    return staging.reported_vs_clean_line_counts(t["reporting_orders"], t["staging_clean"])


def unreported_live_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = batch.order_tables(spark, source_dir, P)
    return staging.unreported_live_orders(t["staging_clean"], t["customers"],
                                          t["reporting_orders"])


# -- checks and the report -----------------------------------------------------

def _check(position: int):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        tables = batch.order_tables(spark, source_dir, P)
        return checks.batch_checks(tables)[position][1]()
    return job


check_order_totals_row_count = _check(0)
check_daily_revenue_reconciles = _check(1)
check_no_null_totals = _check(2)
check_orphan_order_items = _check(3)
check_clean_not_more_than_raw = _check(4)
check_reporting_excludes_cancelled = _check(5)


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.validation_report(spark, source_dir, P)


def validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.summarize(validation_report(spark, source_dir))


# -- the whole batch -------------------------------------------------------------

def run_order_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.run_order_batch(spark, source_dir, params=P)


def restart_order_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.restart_order_batch(spark, source_dir, params=P)


# -- constraints of the input tables -------------------------------------------

def _all_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_inputs(spark, source_dir)


def null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _all_inputs(spark, source_dir)
    return constraints.null_counts(t, {n: s.required for n, s in INPUT_TABLES.items()})


def duplicate_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return constraints.duplicate_keys(_all_inputs(spark, source_dir))


def duplicate_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return constraints.duplicate_emails(read_inputs(spark, source_dir, ("customers",))["customers"])


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_inputs(spark, source_dir, ("customers", "products", "order_headers", "order_items"))
    return constraints.orphan_counts(t)


def constraint_violation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _all_inputs(spark, source_dir)
    return constraints.violation_report(
        t, required={n: s.required for n, s in INPUT_TABLES.items()},
        keys={n: "id" for n in INPUT_TABLES}, unique={"customers": ("email",)},
        references=constraints.INPUT_REFERENCES)


def approx_orders_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null order ids among the lines."""
    items = read_inputs(spark, source_dir, ("order_items",))["order_items"]
    # Relative standard deviation 1%, so the 5% bound holds with wide margin;
    # the sketch merges partial registers, so it is independent of partitioning.
    return items.agg(F.approx_count_distinct("order_id", 0.01).cast("double")
                     .alias("orders_with_items"))
