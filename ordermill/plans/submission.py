"""Starting audited jobs from a shell or scheduler, each as its own process.

    python -m ordermill.plans.submission run_order_batch --source hdfs:///raw --out hdfs:///shop

The process prints the job's rows. It ends with status 0 if the job's tables were written,
with 1 if violated constraints kept them from being written, which it then names, and with
2 if it couldn't do its work. Spark's settings come from ``spark-submit`` or from
``--conf name=value``.
"""

from __future__ import annotations

import argparse
import os
import subprocess
import sys
import traceback
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

import ordermill
from ordermill.plans import channel, jobs, model, seeding
from ordermill.plans.audit import WriteRejected, fail_if_rejected
from ordermill.sources.store import TableStore
from ordermill.sources.tables import OUTPUT_DIR_CONF, output_root


@dataclass(frozen=True)
class AuditedJob:
    """A job whose tables are written together or not at all, and where it keeps them."""

    run: Callable[..., DataFrame]
    folder: str
    group: str = "staging"
    seeded: bool = False

    def store(self, spark: SparkSession, out_root: str) -> TableStore:
        return TableStore(spark, f"{out_root}/{self.folder}")


JOBS = {
    "seed_and_run_batch": AuditedJob(seeding.seed_and_run_batch, "seeded/batch", seeded=True),
    "run_order_batch": AuditedJob(jobs.run_order_batch, "batch"),
    "audited_load_order_tables": AuditedJob(model.audited_load_order_tables, "model", "order_model"),
    "stage_order_lines": AuditedJob(jobs.stage_order_lines, "batch"),
    "audited_write_stage_tables": AuditedJob(jobs.audited_write_stage_tables, "batch"),
    "stage_feed_lines": AuditedJob(channel.stage_feed_lines, "batch", "channel_staging"),
}
SIZES = ("orders", "customers", "products")


def arguments(given: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="ordermill", description="Run one audited job over order tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", required=True, help="folder of the input tables")
    parser.add_argument("--out", required=True, help="folder that the job writes its tables to")
    parser.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE", help="a Spark setting")
    for size in SIZES:
        parser.add_argument(f"--{size}", type=int, help=f"number of {size} to generate, for seed_and_run_batch")
    found = parser.parse_args(given)
    if not JOBS[found.job].seeded and any(getattr(found, size) is not None for size in SIZES):
        parser.error(f"{found.job} reads the {', '.join(SIZES)} it is given")
    return found


def run(spark: SparkSession, chosen: argparse.Namespace) -> None:
    """Run the job and print its rows; :class:`WriteRejected` if its write was blocked."""
    job = JOBS[chosen.job]
    spark.conf.set(OUTPUT_DIR_CONF, chosen.out)
    sizes = {size: getattr(chosen, size) for size in SIZES if getattr(chosen, size) is not None}
    rows = job.run(spark, chosen.source, *([replace(seeding.S, **sizes)] if job.seeded else []))
    print(rows.toPandas().to_string(index=False), flush=True)  # a few summary or violation rows
    fail_if_rejected(job.store(spark, chosen.out), rows, job.group)


def main(given: list[str] | None = None) -> int:
    chosen = arguments(given)
    builder = SparkSession.builder.appName(f"ordermill {chosen.job}")
    for setting in chosen.conf:
        builder = builder.config(*setting.split("=", 1))
    spark = builder.getOrCreate()
    try:
        run(spark, chosen)
    except WriteRejected as error:
        print(error, file=sys.stderr)
        return 1
    except Exception:  # Python itself would end with 1, which says that constraints were violated
        traceback.print_exc()
        return 2
    finally:
        spark.stop()
    return 0


# -- a series of runs -------------------------------------------------------------

RUN_SCHEMA = "run int, job string, exit_status int, violations bigint, tables_written int"
#: Settings of the calling session that its processes share; the rest belongs to that session alone.
SHARED_SETTINGS = ("spark.master", "spark.driver.memory", "spark.executor.memory", "spark.executor.cores",
                   "spark.cores.max", "spark.hadoop.", "spark.sql.", "spark.ui.", "spark.checkpoint.dir",
                   "spark.jars")


def shared_settings(spark: SparkSession) -> dict[str, str]:
    """The settings that processes share, as they are now: those changed since the session began count too."""
    now = dict(spark.sparkContext.getConf().getAll()) | spark.conf.getAll
    return {key: value for key, value in now.items() if key.startswith(SHARED_SETTINGS)}


def submit(spark: SparkSession, name: str, source_dir: str, out_root: str, *more: str) -> tuple[int, int, int]:
    """Run a job as a process: its exit status, the violations that it left and the tables that it wrote."""
    settings = [f"--conf={key}={value}" for key, value in shared_settings(spark).items()]
    library = os.path.dirname(os.path.dirname(ordermill.__file__))
    path = os.pathsep.join(filter(None, [library, os.environ.get("PYTHONPATH")]))
    # The new process starts a Spark of its own instead of speaking to this one's.
    own = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "SPARK_ENV_LOADED"))}
    status = subprocess.run([sys.executable, "-m", __name__, name, "--source", source_dir, "--out", out_root,
                             *settings, *more], env={**own, "PYTHONPATH": path}, stdout=sys.stderr).returncode
    job = JOBS[name]
    store, refused = job.store(spark, out_root), f"{job.group}_violations"
    violations = store.read(refused).agg({"violations": "sum"}).first()[0] if store.exists(refused, refused) else 0
    return status, violations, len((store.commit_info(job.group) or {"tables": {}})["tables"])


def submit_batch_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start a small seeded batch and then each audited job over the given tables, one after another."""
    series = output_root(spark, "submitted", uuid.uuid4().hex)
    # So few orders need no cluster, whose executors take longer to start than the batch to run.
    small = ("--orders", "50", "--customers", "10", "--products", "20", "--conf=spark.master=local[2]")
    return spark.createDataFrame(
        [(number, name, *submit(spark, name, source_dir, f"{series}/{number}", *(small if job.seeded else ())))
         for number, (name, job) in enumerate(JOBS.items(), start=1)], RUN_SCHEMA)


if __name__ == "__main__":
    sys.exit(main())
