"""Reference SQL for the batch jobs, one statement per job.

Each statement states in plain SQL what the matching job in
:mod:`ordermill.plans.jobs` returns, over the input tables registered as
views under their own names. The tests run them on an embedded SQL engine
and compare whole results with the Spark jobs. The load time is the default
of :class:`ordermill.plans.batch.BatchParams`.
"""

from __future__ import annotations

from ordermill.sources.schemas import INPUT_TABLES

LOAD_TS = "TIMESTAMP '2025-01-15 00:00:00'"

ORDER_TOTALS_SQL = """
SELECT order_id, line_count, subtotal,
       CAST(subtotal * 0.085 AS DECIMAL(22,5)) AS tax,
       CAST(subtotal * 1.085 AS DECIMAL(23,5)) AS total
FROM (SELECT i.order_id, COUNT(*) AS line_count,
             CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS subtotal
      FROM order_items i
      WHERE i.order_id IN (SELECT id FROM order_headers)
      GROUP BY i.order_id)
"""

DAILY_ORDER_SUMMARY_SQL = f"""
WITH t AS ({ORDER_TOTALS_SQL})
SELECT CAST(o.created_at AS DATE) AS date, COUNT(*) AS order_count,
       CAST(SUM(t.total) AS DECIMAL(33,5)) AS total_revenue,
       CAST(CAST(SUM(t.total) AS DECIMAL(33,5)) AS DOUBLE) / NULLIF(COUNT(t.total), 0)
         AS avg_order_value
FROM order_headers o JOIN t ON t.order_id = o.id
WHERE o.status <> 'cancelled'
GROUP BY 1
"""

MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT CAST(DATE_TRUNC('month', o.created_at) AS DATE) AS month,
       (SELECT MIN(LOWER(TRIM(p.category, E' \\t\\r\\n'))) FROM products p WHERE p.id = i.product_id) AS category,
       COUNT(*) AS line_count, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) * 1.085 AS DECIMAL(33,5)) AS revenue
FROM order_items i JOIN order_headers o ON o.id = i.order_id
WHERE o.status <> 'cancelled'
GROUP BY 1, 2
"""

_FLAT = f"""
SELECT i.order_id, i.id AS order_item_id, o.customer_id, i.product_id, i.quantity,
       i.unit_price, o.status AS order_status, o.created_at AS order_created_at,
       {LOAD_TS} AS load_ts
FROM order_items i JOIN order_headers o ON o.id = i.order_id
"""

STAGING_RAW_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY order_item_id) AS id, order_id, order_item_id,
       customer_id, product_id, quantity, unit_price, order_status, order_created_at,
       load_ts, TRUE AS is_valid
FROM ({_FLAT})
"""

FLAG_INVALID_LINES_SQL = f"""
SELECT id, order_id, order_item_id, customer_id, product_id, quantity, unit_price,
       order_status, order_created_at, load_ts,
       CASE WHEN order_id IS NULL OR unit_price <= 0 OR quantity <= 0 THEN FALSE
            ELSE is_valid END AS is_valid
FROM ({STAGING_RAW_SQL})
"""

STAGING_CLEAN_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY order_item_id) AS id, order_id, order_item_id,
       customer_id, product_id, quantity, unit_price, order_status, order_created_at
FROM ({FLAG_INVALID_LINES_SQL}) WHERE is_valid
"""

REPORTING_ORDERS_SQL = f"""
WITH h AS (SELECT DISTINCT order_id, customer_id, order_status, order_created_at
           FROM ({STAGING_CLEAN_SQL}) WHERE order_status <> 'cancelled'),
     t AS ({ORDER_TOTALS_SQL})
SELECT h.order_id, h.customer_id, c.name AS customer_name, c.email AS customer_email,
       h.order_status, h.order_created_at, t.line_count, t.subtotal, t.tax, t.total
FROM h JOIN customers c ON c.id = h.customer_id JOIN t ON t.order_id = h.order_id
"""

CHECK_ORDER_TOTALS_ROW_COUNT_SQL = f"""
WITH a AS (SELECT COUNT(*) AS totals FROM ({ORDER_TOTALS_SQL})),
     b AS (SELECT COUNT(DISTINCT order_id) AS orders_with_items FROM order_items)
SELECT totals = orders_with_items AS passed,
       CASE WHEN totals <> orders_with_items THEN 'order_totals has ' || CAST(totals AS VARCHAR)
            || ' rows but ' || CAST(orders_with_items AS VARCHAR) || ' orders have items' END
         AS message,
       totals, orders_with_items
FROM a, b
"""

CHECK_DAILY_REVENUE_RECONCILES_SQL = f"""
WITH a AS (SELECT CAST(COALESCE(ROUND(SUM(total_revenue), 2), 0) AS DECIMAL(38,2))
                    AS summary_revenue
           FROM ({DAILY_ORDER_SUMMARY_SQL})),
     b AS (SELECT CAST(COALESCE(ROUND(SUM(t.total), 2), 0) AS DECIMAL(38,2)) AS order_revenue
           FROM ({ORDER_TOTALS_SQL}) t
           WHERE t.order_id IN (SELECT id FROM order_headers WHERE status <> 'cancelled'))
SELECT summary_revenue = order_revenue AS passed,
       CASE WHEN summary_revenue <> order_revenue THEN 'daily_order_summary total '
            || CAST(summary_revenue AS VARCHAR) || ' != order_totals non-cancelled total '
            || CAST(order_revenue AS VARCHAR) END AS message,
       summary_revenue, order_revenue
FROM a, b
"""

CHECK_NO_NULL_TOTALS_SQL = f"""
WITH a AS (SELECT COUNT(*) FILTER (WHERE subtotal IS NULL OR tax IS NULL OR total IS NULL)
                    AS null_rows
           FROM ({ORDER_TOTALS_SQL}))
SELECT null_rows = 0 AS passed,
       CASE WHEN null_rows <> 0 THEN CAST(null_rows AS VARCHAR)
            || ' rows in order_totals have NULL values' END AS message,
       null_rows
FROM a
"""

CHECK_ORPHAN_ORDER_ITEMS_SQL = """
WITH a AS (SELECT COUNT(*) AS orphan_rows FROM order_items i
           WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.id = i.order_id))
SELECT orphan_rows = 0 AS passed,
       CASE WHEN orphan_rows <> 0 THEN CAST(orphan_rows AS VARCHAR)
            || ' order_items rows reference non-existent orders' END AS message,
       orphan_rows
FROM a
"""

CHECK_CLEAN_NOT_MORE_THAN_RAW_SQL = f"""
WITH a AS (SELECT COUNT(*) AS raw_count FROM ({_FLAT})),
     b AS (SELECT COUNT(*) AS clean_count FROM ({STAGING_CLEAN_SQL}))
SELECT clean_count <= raw_count AS passed,
       CASE WHEN clean_count > raw_count THEN 'staging_clean (' || CAST(clean_count AS VARCHAR)
            || ') has more rows than staging_raw (' || CAST(raw_count AS VARCHAR) || ')' END
         AS message,
       raw_count, clean_count
FROM a, b
"""

CHECK_REPORTING_EXCLUDES_CANCELLED_SQL = f"""
WITH a AS (SELECT COUNT(*) FILTER (WHERE order_status = 'cancelled') AS cancelled_rows
           FROM ({REPORTING_ORDERS_SQL}))
SELECT cancelled_rows = 0 AS passed,
       CASE WHEN cancelled_rows <> 0 THEN 'reporting_orders contains '
            || CAST(cancelled_rows AS VARCHAR) || ' cancelled orders' END AS message,
       cancelled_rows
FROM a
"""

_CHECKS = [
    ("order_totals_row_count", CHECK_ORDER_TOTALS_ROW_COUNT_SQL),
    ("daily_summary_revenue_reconciles", CHECK_DAILY_REVENUE_RECONCILES_SQL),
    ("no_null_totals", CHECK_NO_NULL_TOTALS_SQL),
    ("referential_integrity_order_items", CHECK_ORPHAN_ORDER_ITEMS_SQL),
    ("staging_clean_lte_staging_raw", CHECK_CLEAN_NOT_MORE_THAN_RAW_SQL),
    ("reporting_orders_excludes_cancelled", CHECK_REPORTING_EXCLUDES_CANCELLED_SQL),
]

VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{name}' AS name, passed, message "
    f"FROM ({body})"
    for i, (name, body) in enumerate(_CHECKS, start=1))

# Rows of the staging candidates that break a required column: any null in a
# clean line or a reporting row blocks the audited write.
_STAGE_BLOCKED = f"""
SELECT (SELECT COUNT(*) FROM ({STAGING_CLEAN_SQL})
        WHERE order_id IS NULL OR order_item_id IS NULL OR customer_id IS NULL
           OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
           OR order_status IS NULL OR order_created_at IS NULL)
     + (SELECT COUNT(*) FROM ({REPORTING_ORDERS_SQL})
        WHERE customer_name IS NULL OR customer_email IS NULL OR order_status IS NULL
           OR order_created_at IS NULL OR subtotal IS NULL OR tax IS NULL OR total IS NULL)
  AS blocked
"""

STAGE_ORDER_LINES_SQL = f"""
WITH a AS (SELECT COUNT(*) AS raw_count FROM ({_FLAT})),
     b AS (SELECT COUNT(*) AS clean_count FROM ({STAGING_CLEAN_SQL})),
     c AS ({_STAGE_BLOCKED})
SELECT raw_count, clean_count, raw_count - clean_count AS invalid_count,
       blocked = 0 AS committed
FROM a, b, c
"""

RUN_ORDER_BATCH_SQL = f"""
WITH s AS ({STAGE_ORDER_LINES_SQL}), r AS ({VALIDATION_REPORT_SQL})
SELECT 'normalize' AS step, 'order_totals_rows' AS metric,
       (SELECT COUNT(*) FROM ({ORDER_TOTALS_SQL})) AS value
UNION ALL SELECT 'aggregate', 'daily_summary_rows',
       (SELECT COUNT(*) FROM ({DAILY_ORDER_SUMMARY_SQL}))
UNION ALL SELECT 'stage', 'raw_count', raw_count FROM s
UNION ALL SELECT 'stage', 'clean_count', clean_count FROM s
UNION ALL SELECT 'stage', 'invalid_count', invalid_count FROM s
UNION ALL SELECT 'stage', 'committed', CAST(committed AS BIGINT) FROM s
UNION ALL SELECT 'validate', 'passed', (SELECT COUNT(*) FILTER (WHERE passed) FROM r)
  FROM s WHERE committed
UNION ALL SELECT 'validate', 'failed', (SELECT COUNT(*) FILTER (WHERE NOT passed) FROM r)
  FROM s WHERE committed
"""

INVALID_LINES_BY_RULE_SQL = f"""
WITH f AS ({FLAG_INVALID_LINES_SQL})
SELECT 'order_id_null' AS rule, COUNT(*) FILTER (WHERE order_id IS NULL) AS line_count FROM f
UNION ALL SELECT 'unit_price_not_positive', COUNT(*) FILTER (WHERE unit_price <= 0) FROM f
UNION ALL SELECT 'quantity_not_positive', COUNT(*) FILTER (WHERE quantity <= 0) FROM f
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT o.id AS order_id, o.customer_id, o.status, o.created_at
FROM order_headers o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.id)
"""

ORDERS_ONLY_INVALID_LINES_SQL = f"""
SELECT f.order_id, o.status, COUNT(*) AS line_count
FROM ({FLAG_INVALID_LINES_SQL}) f JOIN order_headers o ON o.id = f.order_id
GROUP BY f.order_id, o.status
HAVING COUNT(*) FILTER (WHERE f.is_valid) = 0
"""

REPORTED_VS_CLEAN_LINE_COUNTS_SQL = f"""
WITH c AS (SELECT order_id, COUNT(*) AS n FROM ({STAGING_CLEAN_SQL}) GROUP BY order_id)
SELECT r.order_id, r.line_count AS reported_line_count,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS clean_line_count
FROM ({REPORTING_ORDERS_SQL}) r LEFT JOIN c ON c.order_id = r.order_id
WHERE r.line_count <> COALESCE(c.n, 0)
"""

UNREPORTED_LIVE_ORDERS_SQL = f"""
WITH h AS (SELECT DISTINCT order_id, customer_id, order_status, order_created_at
           FROM ({STAGING_CLEAN_SQL}) WHERE order_status <> 'cancelled')
SELECT h.order_id, h.customer_id, h.order_status, h.order_created_at,
       CASE WHEN h.customer_id IS NULL THEN 'customer_id_null'
            WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = h.customer_id)
              THEN 'customer_missing'
            ELSE 'totals_missing' END AS reason
FROM h
WHERE h.order_id NOT IN (SELECT order_id FROM ({REPORTING_ORDERS_SQL}))
"""


def _null_rows() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{col}' AS column_name, "
        f"COUNT(*) FILTER (WHERE {col} IS NULL) AS null_count FROM {name}"
        for name, spec in INPUT_TABLES.items() for col in spec.required)


NULL_VIOLATIONS_SQL = _null_rows()

DUPLICATE_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, id AS key_value, COUNT(*) AS row_count FROM {name} "
    f"WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1"
    for name in INPUT_TABLES)

DUPLICATE_EMAILS_SQL = """
SELECT email, COUNT(*) AS customer_count FROM customers
WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
"""

_REFERENCES = [("order_headers", "customer_id", "customers"),
               ("order_items", "order_id", "order_headers"),
               ("order_items", "product_id", "products")]

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
    f"COUNT(*) AS orphan_rows FROM {child} c WHERE c.{col} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{col})"
    for child, col, parent in _REFERENCES)

CONSTRAINT_VIOLATION_REPORT_SQL = f"""
SELECT table_name, constraint_name AS "constraint", column_name, violations FROM (
  SELECT table_name, 'not_null' AS constraint_name, column_name, null_count AS violations
  FROM ({NULL_VIOLATIONS_SQL})
  UNION ALL
  SELECT table_name, 'primary_key', 'id', COUNT(*) FROM ({DUPLICATE_PRIMARY_KEYS_SQL})
  GROUP BY table_name
  UNION ALL
  SELECT 'customers', 'unique', 'email', COUNT(*) FROM ({DUPLICATE_EMAILS_SQL})
  UNION ALL
  SELECT child_table, 'foreign_key', child_column, orphan_rows FROM ({ORPHAN_REFERENCES_SQL})
) WHERE violations > 0
"""


def reference_sql() -> dict[str, str]:
    """Job name to the SQL that states its result."""
    return {
        "order_totals": ORDER_TOTALS_SQL,
        "daily_order_summary": DAILY_ORDER_SUMMARY_SQL,
        "monthly_category_revenue": MONTHLY_CATEGORY_REVENUE_SQL,
        "staging_raw": STAGING_RAW_SQL,
        "flag_invalid_lines": FLAG_INVALID_LINES_SQL,
        "staging_clean": STAGING_CLEAN_SQL,
        "reporting_orders": REPORTING_ORDERS_SQL,
        "check_order_totals_row_count": CHECK_ORDER_TOTALS_ROW_COUNT_SQL,
        "check_daily_revenue_reconciles": CHECK_DAILY_REVENUE_RECONCILES_SQL,
        "check_no_null_totals": CHECK_NO_NULL_TOTALS_SQL,
        "check_orphan_order_items": CHECK_ORPHAN_ORDER_ITEMS_SQL,
        "check_clean_not_more_than_raw": CHECK_CLEAN_NOT_MORE_THAN_RAW_SQL,
        "check_reporting_excludes_cancelled": CHECK_REPORTING_EXCLUDES_CANCELLED_SQL,
        "validation_report": VALIDATION_REPORT_SQL,
        "stage_order_lines": STAGE_ORDER_LINES_SQL,
        "rerun_stage_order_lines": STAGE_ORDER_LINES_SQL,
        "run_order_batch": RUN_ORDER_BATCH_SQL,
        "restart_order_batch": RUN_ORDER_BATCH_SQL,
        "invalid_lines_by_rule": INVALID_LINES_BY_RULE_SQL,
        "orders_without_lines": ORDERS_WITHOUT_LINES_SQL,
        "orders_only_invalid_lines": ORDERS_ONLY_INVALID_LINES_SQL,
        "reported_vs_clean_line_counts": REPORTED_VS_CLEAN_LINE_COUNTS_SQL,
        "unreported_live_orders": UNREPORTED_LIVE_ORDERS_SQL,
        "null_violations": NULL_VIOLATIONS_SQL,
        "duplicate_primary_keys": DUPLICATE_PRIMARY_KEYS_SQL,
        "duplicate_emails": DUPLICATE_EMAILS_SQL,
        "orphan_references": ORPHAN_REFERENCES_SQL,
        "constraint_violation_report": CONSTRAINT_VIOLATION_REPORT_SQL,
    }
