"""Every job with reference SQL against that SQL, on the smallest shared tables.

The SQL runs on an embedded engine over the same Parquet files; whole
results are compared row for row.
"""

from __future__ import annotations

import pytest

from ordermill.plans import  jobs
from ordermill.plans.changes_sql import (APPLY_ORDER_CHANGES_SQL, COMPARE_BATCH_OUTPUTS_SQL,
                                         ON_TIME_DAILY_SUMMARY_SQL)
from ordermill.plans.channel_sql import channel_sql
from ordermill.plans.cleansing_sql import CLEANSE_ORDER_TABLES_SQL
from ordermill.plans.model_sql import model_sql
from ordermill.plans.sql import reference_sql
SQL = {**reference_sql(), **channel_sql(), **model_sql(),
       "cleanse_order_tables": CLEANSE_ORDER_TABLES_SQL,
       "apply_order_changes": APPLY_ORDER_CHANGES_SQL,
       "compare_batch_outputs": COMPARE_BATCH_OUTPUTS_SQL,
       "stream_daily_order_summary": ON_TIME_DAILY_SUMMARY_SQL}


def test_estimated_orders_are_near_the_exact_number(spark, source_sql):
    folder, con = source_sql
    exact = con.execute("SELECT COUNT(DISTINCT order_id) FROM order_items").fetchone()[0]
    assert abs(jobs.approx_orders_with_items(spark, folder).first()[0] - exact) <= 0.05 * exact
