"""Order lines are dealt out in parts that stay small however many lines there are."""

from __future__ import annotations

import pytest
from order_rows import TEST_CUSTOMER, TEST_PRODUCT, frames, money, ts

from ordermill.functions import parts
from ordermill.plans import batch, jobs, upkeep

LINES = 200


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    """Order tables of 200 orders with a line each, every tenth of them invalid, and parts of 10 lines."""
    monkeypatch.setattr(parts, "ROWS_IN_PART", 10)
    tables = frames(spark, [TEST_CUSTOMER], [TEST_PRODUCT],
                    [(n, 1, "pending", ts("2024-11-20 00:00:00")) for n in range(LINES)],
                    [(n, n, 1, n % 10, money("1.00")) for n in range(LINES)])
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_staging_lines_stay_in_small_parts(spark, folder):
    assert batch.order_tables(spark, folder)["staging_raw"].rdd.getNumPartitions() >= LINES // 10
    found = jobs.orders_only_invalid_lines(spark, folder).collect()
    assert sorted(tuple(r) for r in found) == [(n, "pending", 1) for n in range(0, LINES, 10)]


def test_refreshed_totals_are_computed_in_small_parts(spark, folder, out_dir):
    refreshed = upkeep.refresh_order_totals(spark, folder)
    assert len(refreshed.inputFiles()) >= LINES // 20
    assert sorted((r["order_id"], r["subtotal"]) for r in refreshed.collect()) == [
        (n, money(f"{n % 10}.00")) for n in range(LINES)]
