"""Reference SQL for changed outputs: everything computed anew over the changed orders."""

from ordermill.plans.sql import DAILY_ORDER_SUMMARY_SQL, ORDER_TOTALS_SQL, REPORTING_ORDERS_SQL

# Orders and lines after the logs; inside, the stored tables are named with their schema.
CHANGED_ORDERS_SQL = """
WITH newest AS (
  SELECT order_id, customer_id, status, created_at FROM order_header_log
  WHERE order_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, id DESC) = 1),
order_headers AS (
  SELECT id, customer_id, status, created_at FROM main.order_headers
  WHERE id NOT IN (SELECT order_id FROM newest)
  UNION ALL SELECT * FROM newest),
order_items AS (
  SELECT id, order_id, product_id, quantity, unit_price FROM main.order_items
  WHERE id NOT IN (SELECT id FROM order_line_log)
  UNION ALL
  SELECT DISTINCT id, order_id, product_id, quantity, unit_price FROM order_line_log)
"""

APPLY_ORDER_CHANGES_SQL = f"""
SELECT COALESCE(b.date, a.date) AS date, COALESCE(b.order_count, 0) AS orders_before,
       COALESCE(a.order_count, 0) AS orders_after, b.total_revenue AS revenue_before,
       a.total_revenue AS revenue_after
FROM ({DAILY_ORDER_SUMMARY_SQL}) b
FULL JOIN ({CHANGED_ORDERS_SQL} SELECT * FROM ({DAILY_ORDER_SUMMARY_SQL})) a
  ON a.date IS NOT DISTINCT FROM b.date
WHERE a.order_count IS DISTINCT FROM b.order_count OR a.total_revenue IS DISTINCT FROM b.total_revenue
"""


def _changed_rows(table: str, key: str, body: str, columns: list[str]) -> str:
    tests = ", ".join(
        f"CASE WHEN a.{c} IS DISTINCT FROM b.{c}"
        + (f" AND COALESCE(ABS(a.{c} - b.{c}) > 1e-9 * GREATEST(ABS(a.{c}), ABS(b.{c})), TRUE)"
           if c == "avg_order_value" else "") + f" THEN '{c}' END" for c in columns)
    return f"""
SELECT '{table}' AS table_name, CAST(COALESCE(a.{key}, b.{key}) AS VARCHAR) AS row_key,
       CASE WHEN b.held IS NULL THEN 'added' WHEN a.held IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN a.held AND b.held THEN LIST_FILTER([{tests}], lambda x: x IS NOT NULL)
            ELSE [] END AS changed_columns
FROM (SELECT *, TRUE AS held FROM ({body})) b
FULL JOIN ({CHANGED_ORDERS_SQL} SELECT *, TRUE AS held FROM ({body})) a ON a.{key} IS NOT DISTINCT FROM b.{key}
"""


COMPARE_BATCH_OUTPUTS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join([
    _changed_rows("order_totals", "order_id", ORDER_TOTALS_SQL, ["line_count", "subtotal", "tax", "total"]),
    _changed_rows("daily_order_summary", "date", DAILY_ORDER_SUMMARY_SQL,
                  ["order_count", "total_revenue", "avg_order_value"]),
    _changed_rows("reporting_orders", "order_id", REPORTING_ORDERS_SQL,
                  ["customer_id", "customer_name", "customer_email", "order_status", "order_created_at",
                   "line_count", "subtotal", "tax", "total"]),
]) + ") WHERE change <> 'changed' OR LEN(changed_columns) > 0"

# The daily summary after the log records that arrived within 48 hours of their order's day.
ON_TIME_DAILY_SUMMARY_SQL = f"""
WITH newest AS (
  SELECT order_id, customer_id, status, created_at FROM order_header_log
  WHERE order_id IS NOT NULL AND arrived_at <= CAST(created_at AS DATE) + INTERVAL 3 DAY
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, id DESC) = 1),
order_headers AS (
  SELECT id, customer_id, status, created_at FROM main.order_headers
  WHERE id NOT IN (SELECT order_id FROM newest)
  UNION ALL SELECT * FROM newest),
on_time AS (
  SELECT DISTINCT l.id, l.order_id, l.product_id, l.quantity, l.unit_price
  FROM order_line_log l LEFT JOIN order_headers o ON o.id = l.order_id
  WHERE o.created_at IS NULL OR l.arrived_at <= CAST(o.created_at AS DATE) + INTERVAL 3 DAY),
order_items AS (
  SELECT id, order_id, product_id, quantity, unit_price FROM main.order_items
  WHERE id NOT IN (SELECT id FROM on_time)
  UNION ALL SELECT * FROM on_time)
SELECT * FROM ({DAILY_ORDER_SUMMARY_SQL})
"""
