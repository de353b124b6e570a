"""Audited jobs started from a command line: their rows, their exit status and what they leave."""

from __future__ import annotations

import os
import subprocess

import pytest
from order_rows import TEST_CUSTOMER, TEST_PRODUCT, frames, money, ts

from ordermill.plans import submission


@pytest.fixture
def shop(spark, tmp_path, out_dir):
    """Writes a shop whose second order names customer ``buyer``; returns its folder."""
    def make(buyer):
        orders = [(1, 1, "pending", ts("2024-05-01 10:00:00")), (2, buyer, "shipped", ts("2024-05-02 10:00:00"))]
        tables = frames(spark, [TEST_CUSTOMER], [TEST_PRODUCT], orders, [(i, i, 1, 2, money("3.00")) for i in (1, 2)])
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/in/{name}.parquet")
        return f"{tmp_path}/in"
    return make


def test_sizes_are_for_generated_orders_only():
    with pytest.raises(SystemExit):
        submission.arguments(["run_order_batch", "--source", "a", "--out", "b", "--orders", "5"])


def test_processes_share_the_current_settings(spark, tmp_path, out_dir, monkeypatch):
    started = []

    def start(command, **_):
        started.append(dict(setting.split("=", 1) for setting in submission.arguments(command[3:]).conf))
        return subprocess.CompletedProcess(command, 0)

    monkeypatch.setattr(submission.subprocess, "run", start)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        submission.submit_batch_jobs(spark, f"{tmp_path}/in")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [settings["spark.sql.shuffle.partitions"] for settings in started] == ["3"] * 6
    assert [settings["spark.master"] for settings in started] == ["local[2]"] + [spark.sparkContext.master] * 5
