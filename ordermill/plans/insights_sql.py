"""Reference SQL for the analyses, each computed directly from the source tables."""

from ordermill.plans.sql import ORDER_TOTALS_SQL

# Every order's last record up to the end of every day, instead of intervals.
ORDER_STATUS_BY_DAY_SQL = """
WITH days AS (
  SELECT CAST(UNNEST(GENERATE_SERIES(DATE_TRUNC('day', MIN(arrived_at)), DATE_TRUNC('day', MAX(arrived_at)),
                                     INTERVAL 1 DAY)) AS DATE) AS date FROM order_header_log),
records AS (
  SELECT DISTINCT id, order_id, status, arrived_at FROM order_header_log WHERE order_id IS NOT NULL
  UNION ALL SELECT NULL, id, status, TIMESTAMP '1900-01-01' FROM order_headers),
standing AS (
  SELECT d.date, r.order_id, r.status FROM days d JOIN records r ON r.arrived_at < d.date + INTERVAL 1 DAY
  QUALIFY ROW_NUMBER() OVER (PARTITION BY d.date, r.order_id ORDER BY r.arrived_at DESC, r.id DESC) = 1)
SELECT date, status, COUNT(*) AS orders FROM standing GROUP BY ALL
"""

CUSTOMER_RETENTION_SQL = f"""
WITH live AS (
  SELECT o.customer_id, DATE_TRUNC('month', o.created_at) AS month, t.total,
         MIN(DATE_TRUNC('month', o.created_at)) OVER (PARTITION BY o.customer_id) AS first_month
  FROM order_headers o LEFT JOIN ({ORDER_TOTALS_SQL}) t ON t.order_id = o.id
  WHERE o.status <> 'cancelled' AND o.customer_id IS NOT NULL AND o.created_at IS NOT NULL)
SELECT CAST(first_month AS DATE) AS first_month,
       CAST(DATE_DIFF('month', first_month, month) AS INT) AS months_later,
       COUNT(DISTINCT customer_id) AS customers, SUM(total) AS revenue
FROM live GROUP BY ALL
"""

UNUSUAL_REVENUE_DAYS_SQL = """
WITH named AS (SELECT DISTINCT id, LOWER(TRIM(category, E' \\t\\r\\n')) AS category FROM products),
lines AS (
  SELECT CAST(o.created_at AS DATE) AS date, n.category, i.quantity * i.unit_price * 1.085 AS revenue
  FROM order_items i JOIN order_headers o ON o.id = i.order_id LEFT JOIN named n ON n.id = i.product_id
  WHERE o.status <> 'cancelled' AND o.created_at IS NOT NULL),
days AS (
  SELECT c.category, CAST(d.day AS DATE) AS date
  FROM (SELECT DISTINCT category FROM lines) c,
       (SELECT UNNEST(GENERATE_SERIES(MIN(date), MAX(date), INTERVAL 1 DAY)) AS day FROM lines) d),
daily AS (
  SELECT d.category, d.date, COALESCE(SUM(l.revenue), 0) AS revenue
  FROM days d LEFT JOIN lines l ON l.date = d.date AND l.category IS NOT DISTINCT FROM d.category GROUP BY ALL),
judged AS (
  SELECT a.date, a.category, a.revenue, LIST_SORT(LIST(b.revenue)) AS earlier
  FROM daily a JOIN daily b ON b.category IS NOT DISTINCT FROM a.category
    AND DATE_DIFF('day', b.date, a.date) IN (7, 14, 21, 28, 35, 42, 49, 56, 63)
  GROUP BY ALL HAVING COUNT(*) = 9),
measured AS (
  SELECT date, category, revenue, earlier[5] AS expected,
         LIST_SORT(LIST_TRANSFORM(earlier, lambda x: ABS(x - earlier[5])))[5] AS spread FROM judged)
SELECT * FROM measured WHERE ABS(revenue - expected) > 5 * spread
"""

MERGE_CUSTOMER_ACCOUNTS_SQL = """
WITH keyed AS (
  SELECT id, MIN(id) OVER (PARTITION BY LOWER(TRIM(email, E' \\t\\r\\n'))) AS owner FROM customers
  WHERE TRIM(email, E' \\t\\r\\n') <> '')
SELECT k.id AS customer_id, k.owner AS merged_into, COUNT(o.id) AS orders_moved
FROM keyed k LEFT JOIN order_headers o ON o.customer_id = k.id WHERE k.id <> k.owner GROUP BY ALL
"""

# Sets of two and three products; larger ones are tested on small baskets.
FREQUENT_PAIRS_AND_TRIPLES_SQL = """
WITH baskets AS (
  SELECT DISTINCT o.id AS order_id, i.product_id FROM order_items i JOIN order_headers o ON o.id = i.order_id
  WHERE o.status <> 'cancelled' AND NOT COALESCE(i.quantity <= 0, FALSE) AND NOT COALESCE(i.unit_price <= 0, FALSE)
    AND i.product_id IS NOT NULL),
alone AS (SELECT product_id, COUNT(*) / (SELECT COUNT(DISTINCT order_id) FROM baskets) AS share FROM baskets GROUP BY ALL),
sets AS (
  SELECT [a.product_id, b.product_id] AS product_ids, COUNT(*) AS order_count
  FROM baskets a JOIN baskets b ON b.order_id = a.order_id AND b.product_id > a.product_id GROUP BY ALL HAVING COUNT(*) >= 20
  UNION ALL
  SELECT [a.product_id, b.product_id, c.product_id], COUNT(*)
  FROM baskets a JOIN baskets b ON b.order_id = a.order_id AND b.product_id > a.product_id
  JOIN baskets c ON c.order_id = a.order_id AND c.product_id > b.product_id GROUP BY ALL HAVING COUNT(*) >= 20)
SELECT product_ids, order_count, order_count / (SELECT COUNT(DISTINCT order_id) FROM baskets)
       / (SELECT PRODUCT(share) FROM alone WHERE LIST_CONTAINS(product_ids, product_id)) AS lift
FROM sets
"""


def profile_sql(tables: dict[str, list[tuple[str, bool]]]) -> str:
    """The profile of every column; ``tables`` gives each one's name and whether it is a BIGINT."""
    parts = []
    for table, columns in tables.items():
        for column, number in columns:
            held = " UNION ALL ".join(
                f"SELECT '{other}' AS parent, COUNT(*) AS held FROM {table} WHERE {column} IN (SELECT id FROM {other})"
                for other in tables if other != table)
            parent = (f"(SELECT MIN_BY(parent, (-held, parent)) FROM ({held}) WHERE held > 0 "
                      f"AND held >= 0.95 * (SELECT COUNT({column}) FROM {table}))") if number else "NULL"
            orphans = (f"(SELECT COUNT({column}) FROM {table}) - (SELECT MAX(held) FROM ({held}))") if number else "NULL"
            parts.append(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS row_count,
       COUNT(*) - COUNT({column}) AS null_count, COUNT(DISTINCT {column}) AS distinct_count,
       COALESCE((SELECT MAX(n) FROM (SELECT COUNT({column}) AS n FROM {table} GROUP BY {column})), 0) AS top_count,
       {parent} AS refers_to, CASE WHEN {parent} IS NOT NULL THEN {orphans} END AS orphan_count FROM {table}""")
    return "\nUNION ALL\n".join(parts)
