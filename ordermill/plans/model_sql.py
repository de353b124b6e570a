"""Reference SQL for the model and upkeep jobs, over the input tables as views.

Upserts and appends are stated by what the stored table must equal
afterwards: the same table computed over all orders at once.
"""

from __future__ import annotations

from ordermill.plans.sql import DAILY_ORDER_SUMMARY_SQL, ORDER_TOTALS_SQL
from ordermill.sources.schemas import INPUT_TABLES

_LOAD_TABLES = ("customers", "products", "order_headers", "order_items")

LOAD_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}"
    for name in INPUT_TABLES)

_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, 'not_null' AS c, '{col}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {col} IS NULL) AS violations FROM {name}"
    for name in _LOAD_TABLES for col in INPUT_TABLES[name].columns)

_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{name}', 'primary_key', 'id', COUNT(*) FROM "
    f"(SELECT id FROM {name} WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)"
    for name in _LOAD_TABLES)

AUDITED_LOAD_ORDER_TABLES_SQL = f"""
SELECT table_name, c AS "constraint", column_name, violations FROM (
  {_NOT_NULL}
  UNION ALL
  {_KEYS}
  UNION ALL
  SELECT 'customers', 'unique', 'email', COUNT(*) FROM
    (SELECT email FROM customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'order_headers', 'foreign_key', 'customer_id', COUNT(*) FROM order_headers o
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id)
  UNION ALL
  SELECT 'order_items', 'foreign_key', 'order_id', COUNT(*) FROM order_items i
    WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.id = i.order_id)
  UNION ALL
  SELECT 'order_items', 'foreign_key', 'product_id', COUNT(*) FROM order_items i
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = i.product_id)
) WHERE violations > 0
"""

ASSIGN_DENSE_IDS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY i.id) AS id, i.id AS order_item_id
FROM order_items i JOIN order_headers o ON o.id = i.order_id
"""

APPEND_ORDER_TOTALS_SQL = f"SELECT COUNT(*) AS row_count FROM ({ORDER_TOTALS_SQL})"


def model_sql() -> dict[str, str]:
    """SQL of every model and upkeep job that has a fixed result, by job name."""
    return {
        "append_order_totals": APPEND_ORDER_TOTALS_SQL,
        "refresh_order_totals": ORDER_TOTALS_SQL,
        "refresh_daily_summary": DAILY_ORDER_SUMMARY_SQL,
    }
