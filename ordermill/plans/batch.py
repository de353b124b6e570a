"""The order batch: totals, daily summary, audited staging and the checks.

Every step reads the tables published by the step before it, so each
expensive plan runs once and a later step starts from a short lineage.
Tables are published through :class:`ordermill.sources.store.TableStore`:
a reader sees the previous complete table or the new complete one, never a
half-written folder, and the three staging tables appear together or not at
all.

Every run has an id, which each step stores with its tables. When a run stops
part-way, :func:`run_order_batch` with ``resume=True`` goes on under the id of
that run and reuses only the steps that carry it; a run that came to its end is
never resumed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.money import EXCLUDED_STATUS, TAX_RATE, as_decimal
from ordermill.functions.parts import dealt_by
from ordermill.operators import checks, staging, totals
from ordermill.plans.audit import check_and_commit
from ordermill.sources.schemas import REPORTING_ORDERS, STAGING_CLEAN, STAGING_RAW
from ordermill.sources.shared import saved
from ordermill.sources.store import TableStore
from ordermill.sources.tables import output_root, read_inputs

# Load time used when the caller gives none; a fixed value keeps reruns identical.
DEFAULT_LOAD_TS = dt.datetime(2025, 1, 15, 0, 0, 0)

STAGE_TABLES = ("staging_raw", "staging_clean", "reporting_orders")
STAGE_SPECS = {"staging_raw": STAGING_RAW, "staging_clean": STAGING_CLEAN,
               "reporting_orders": REPORTING_ORDERS}

SUMMARY_SCHEMA = T.StructType([
    T.StructField("step", T.StringType(), False),
    T.StructField("metric", T.StringType(), False),
    T.StructField("value", T.LongType(), False),
])
STAGE_COUNTS_SCHEMA = T.StructType([
    T.StructField("raw_count", T.LongType(), False),
    T.StructField("clean_count", T.LongType(), False),
    T.StructField("invalid_count", T.LongType(), False),
    T.StructField("committed", T.BooleanType(), False),
])


class StagingExists(RuntimeError):
    """Staging tables are already stored and the rerun mode refuses to replace them."""


@dataclass(frozen=True)
class BatchParams:
    tax_rate: object = TAX_RATE
    excluded_status: str = EXCLUDED_STATUS
    load_ts: dt.datetime = DEFAULT_LOAD_TS

    def as_meta(self) -> dict:
        return {"tax_rate": str(as_decimal(self.tax_rate)),
                "excluded_status": self.excluded_status,
                "load_ts": self.load_ts.replace(microsecond=0).isoformat()}


@dataclass
class StageResult:
    raw_count: int
    clean_count: int
    committed: bool
    violations: list[Row] = field(default_factory=list)

    @property
    def invalid_count(self) -> int:
        return self.raw_count - self.clean_count

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.raw_count, self.clean_count, self.invalid_count, self.committed)],
            STAGE_COUNTS_SCHEMA)


def run_key(params: BatchParams, source: str) -> str:
    body = json.dumps({"params": params.as_meta(), "source": source}, sort_keys=True)
    return hashlib.sha256(body.encode()).hexdigest()[:24]


def batch_store(spark: SparkSession, root: str | None = None) -> TableStore:
    return TableStore(spark, root or output_root(spark, "batch"))


# -- single steps over DataFrames --------------------------------------------

def build_staging(orders: DataFrame, items: DataFrame, customers: DataFrame,
                  order_totals: DataFrame, params: BatchParams) -> dict[str, DataFrame]:
    """The three staging candidates as lazy frames.

    Flagged raw rows are built once; the clean table is derived from them and
    the reporting table from the clean lines and the stored totals.
    """
    raw = staging.flag_invalid(staging.staging_raw(orders, items, params.load_ts))
    return {"staging_raw": raw, **finish_staging(raw, customers, order_totals, params)}


def finish_staging(raw: DataFrame, customers: DataFrame, order_totals: DataFrame,
                   params: BatchParams) -> dict[str, DataFrame]:
    """staging_clean and reporting_orders from flagged raw rows.

    Reporting reads no staging id, so it starts from the unnumbered clean lines.
    """
    clean = staging.renumbered_clean(raw)
    report = staging.reporting_orders(staging.clean_lines(raw), customers, order_totals,
                                      params.excluded_status)
    return {"staging_clean": clean, "reporting_orders": report}


def stage_and_publish(store: TableStore, raw: DataFrame,
                      finish: Callable[[DataFrame], dict[str, DataFrame]],
                      meta: dict | None = None, group: str = "staging") -> StageResult:
    """Write the candidates unpublished, check them, publish all three or none.

    staging_raw is written first and the other two tables are derived from
    the written files by ``finish``, so the join that builds the raw rows
    runs once; later steps read its columnar output.
    """
    version = store.new_version()
    folders = store.write_version(group, {"staging_raw": raw}, version)
    written_raw = store.read_version(group, folders)["staging_raw"]
    folders.update(store.write_version(group, finish(written_raw), version))
    written = store.read_version(group, folders)
    raw_n = written["staging_raw"].count()
    clean_n = written["staging_clean"].count()
    violations = check_and_commit(store, group, folders, STAGE_SPECS, meta)
    return StageResult(raw_n, clean_n, not violations, violations)


def stage_lines(store: TableStore, orders: DataFrame, items: DataFrame, customers: DataFrame,
                order_totals: DataFrame, params: BatchParams,
                meta: dict | None = None) -> StageResult:
    """Stage order lines into ``store`` all or none."""
    raw = staging.flag_invalid(staging.staging_raw(orders, items, params.load_ts))
    return stage_and_publish(
        store, raw, lambda written: finish_staging(written, customers, order_totals, params),
        meta)


# -- the whole batch ------------------------------------------------------------

def _current(store: TableStore, group: str, run_id: str) -> bool:
    return store.meta(group).get("run_id") == run_id


def _begin(store: TableStore, key: str, resume: bool) -> str:
    """The id of the stopped run to go on with, or a new one."""
    last = store.meta("run")
    if resume and last.get("run_key") == key and not last.get("ended"):
        return last["run_id"]
    run_id = uuid.uuid4().hex
    store.commit("run", {}, {"run_id": run_id, "run_key": key, "ended": False})
    return run_id


def _publish_one(store: TableStore, group: str, df: DataFrame, meta: dict) -> DataFrame:
    store.publish(group, {group: df}, meta)
    return store.read(group)


def run_batch(spark: SparkSession, inputs: dict[str, DataFrame], store: TableStore,
              params: BatchParams = BatchParams(), *, source: str = "",
              resume: bool = False) -> DataFrame:
    """Run the batch over ``customers``, ``order_headers`` and ``order_items`` frames.

    Returns the step summary as ``(step, metric, value)`` rows. With
    ``resume``, a run with the same parameters and source that stopped part-way
    is finished, and the steps that it published are kept.
    """
    key = run_key(params, source)
    run_id = _begin(store, key, resume)
    meta = {"run_id": run_id, "run_key": key, **params.as_meta()}
    orders, items, customers = (inputs["order_headers"], inputs["order_items"],
                                inputs["customers"])
    rows: list[tuple[str, str, int]] = []

    if _current(store, "order_totals", run_id):
        totals_df = store.read("order_totals")
    else:
        totals_df = _publish_one(store, "order_totals",
                                 totals.order_totals(orders, items, params.tax_rate), meta)
    rows.append(("normalize", "order_totals_rows", totals_df.count()))

    if _current(store, "daily_order_summary", run_id):
        daily_df = store.read("daily_order_summary")
    else:
        daily_df = _publish_one(
            store, "daily_order_summary",
            totals.daily_summary(orders, totals_df, params.excluded_status), meta)
    rows.append(("aggregate", "daily_summary_rows", daily_df.count()))

    if _current(store, "staging", run_id):
        written = {n: store.read("staging", n) for n in STAGE_TABLES}
        result = StageResult(written["staging_raw"].count(),
                             written["staging_clean"].count(), True)
    else:
        result = stage_lines(store, orders, items, customers, totals_df, params, meta)
        written = {n: store.read("staging", n) for n in STAGE_TABLES} if result.committed else {}
    rows += [("stage", "raw_count", result.raw_count),
             ("stage", "clean_count", result.clean_count),
             ("stage", "invalid_count", result.invalid_count),
             ("stage", "committed", int(result.committed))]
    ended = {"run_id": run_id, "run_key": key, "ended": True}
    if not result.committed:
        store.commit("run", {}, ended)
        return spark.createDataFrame(rows, SUMMARY_SCHEMA)

    if _current(store, "validation_report", run_id):
        report = store.read("validation_report")
    else:
        tables = {"order_items": items, "order_headers": orders, "order_totals": totals_df,
                  "daily_order_summary": daily_df, **written}
        report = _publish_one(
            store, "validation_report",
            checks.validate(spark, checks.batch_checks(tables, params.excluded_status)), meta)
    tally = report.agg(F.count_if("passed").alias("p"), F.count_if(~F.col("passed")).alias("f")).first()
    rows += [("validate", "passed", int(tally["p"])), ("validate", "failed", int(tally["f"]))]
    store.commit("run", {}, ended)
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


# -- jobs over a folder of input tables -----------------------------------------

def order_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_inputs(spark, source_dir, ("customers", "order_headers", "order_items"))


def run_order_batch(spark: SparkSession, source_dir: str, *, out_root: str | None = None,
                    params: BatchParams = BatchParams(), resume: bool = False) -> DataFrame:
    """The whole batch over the order tables stored in ``source_dir``."""
    store = batch_store(spark, out_root)
    return run_batch(spark, order_inputs(spark, source_dir), store, params,
                     source=source_dir, resume=resume)


def restart_order_batch(spark: SparkSession, source_dir: str, *, out_root: str | None = None,
                        params: BatchParams = BatchParams()) -> DataFrame:
    """Finish a batch that stopped part-way, keeping steps it already published."""
    return run_order_batch(spark, source_dir, out_root=out_root, params=params, resume=True)


def check_mode(store: TableStore, mode: str) -> None:
    """Raise :class:`StagingExists` if ``mode`` is 'refuse' and staging tables are stored.

    Tables that were only declared don't count.
    """
    if mode not in ("refuse", "replace"):
        raise ValueError("mode must be 'refuse' or 'replace'")
    if mode == "refuse" and store.exists("staging") and not store.meta("staging").get("declared"):
        found = sorted(store.commit_info("staging")["tables"])
        raise StagingExists("staging tables already stored: " + ", ".join(found))


def stage_order_lines(spark: SparkSession, source_dir: str, *, out_root: str | None = None,
                      params: BatchParams = BatchParams(), mode: str = "replace") -> StageResult:
    """Stage the order lines and publish the three tables all or none.

    ``mode='refuse'`` raises :class:`StagingExists` when staging tables are
    already stored; ``'replace'`` swaps them for the new ones. A rejected
    write leaves the stored tables as they were.
    """
    store = batch_store(spark, out_root)
    check_mode(store, mode)
    t = order_inputs(spark, source_dir)
    order_totals = totals.order_totals(t["order_headers"], t["order_items"], params.tax_rate)
    return stage_lines(store, t["order_headers"], t["order_items"], t["customers"],
                       order_totals, params, {"source": source_dir, **params.as_meta()})


class Tables(dict):
    """Tables by name, each built when it is first read, so a step that needs one
    table neither reads the others nor fails when they are missing."""

    def __init__(self, builders: dict[str, Callable[[Tables], DataFrame]]):
        super().__init__()
        self.builders = builders

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self.builders[name](self)
        return self[name]


def order_tables(spark: SparkSession, source_dir: str, params: BatchParams = BatchParams(),
                 keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> Tables:
    """Every batch output as a lazy frame, for reading single steps without writing.

    What several steps read, the order totals and the staging lines, goes through
    ``keep``; with ``saved`` each is computed once.

    The staging lines are not numbered: whoever reads them here counts or
    joins them and never looks at their ids.
    """
    read = lambda name: lambda t: read_inputs(spark, source_dir, (name,))[name]
    return Tables({
        **{name: read(name) for name in ("customers", "order_headers", "order_items")},
        "order_totals": lambda t: keep(totals.order_totals(
            t["order_headers"], t["order_items"], params.tax_rate)),
        "daily_order_summary": lambda t: totals.daily_summary(
            t["order_headers"], t["order_totals"], params.excluded_status),
        "staging_raw": lambda t: keep(staging.flag_invalid(staging.flatten_lines(
            t["order_headers"], dealt_by(t["order_items"], "order_id"), params.load_ts))),
        "staging_clean": lambda t: staging.clean_lines(t["staging_raw"]),
        "reporting_orders": lambda t: staging.reporting_orders(
            t["staging_clean"], t["customers"], t["order_totals"], params.excluded_status),
    })


def validation_report(spark: SparkSession, source_dir: str,
                      params: BatchParams = BatchParams(), *,
                      out_root: str | None = None) -> DataFrame:
    """Run the six checks over the batch outputs and publish the report."""
    report = checks.validate(spark, checks.batch_checks(
        order_tables(spark, source_dir, params, saved), params.excluded_status))
    return _publish_one(batch_store(spark, out_root), "validation_report", report,
                        {"source": source_dir, **params.as_meta()})
