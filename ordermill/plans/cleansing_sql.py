"""Reference SQL for the rows that cleansing sets aside, for comparison in the tests."""

CLEANSE_ORDER_TABLES_SQL = """
WITH c0 AS (
  SELECT DISTINCT *, CASE WHEN name IS NULL THEN 'name' WHEN email IS NULL THEN 'email'
                          WHEN created_at IS NULL THEN 'created_at' END AS missing
  FROM customers),
c AS (
  SELECT 'customers' AS table_name, id,
         CASE WHEN missing IS NOT NULL THEN 'not_null'
              WHEN id > MIN(id) FILTER (WHERE missing IS NULL) OVER (PARTITION BY email)
                THEN 'unique' END AS broken,
         COALESCE(missing, 'email') AS column_name
  FROM c0),
p AS (
  SELECT 'products' AS table_name, id, CASE WHEN missing IS NOT NULL THEN 'not_null' END AS broken,
         missing AS column_name
  FROM (SELECT DISTINCT *, CASE WHEN name IS NULL THEN 'name' WHEN category IS NULL THEN 'category'
                                WHEN unit_price IS NULL THEN 'unit_price' END AS missing
        FROM products)),
o AS (
  SELECT 'order_headers' AS table_name, id,
         CASE WHEN missing IS NOT NULL THEN 'not_null'
              WHEN customer_id NOT IN (SELECT id FROM c WHERE broken IS NULL) THEN 'foreign_key'
         END AS broken,
         COALESCE(missing, 'customer_id') AS column_name
  FROM (SELECT DISTINCT *, CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN status IS NULL THEN 'status'
                                WHEN created_at IS NULL THEN 'created_at' END AS missing
        FROM order_headers)),
i AS (
  SELECT 'order_items' AS table_name, id,
         CASE WHEN missing IS NOT NULL THEN 'not_null' WHEN no_order OR no_product THEN 'foreign_key' END AS broken,
         CASE WHEN missing IS NOT NULL THEN missing WHEN no_order THEN 'order_id' ELSE 'product_id' END
           AS column_name
  FROM (SELECT DISTINCT *,
               CASE WHEN order_id IS NULL THEN 'order_id' WHEN product_id IS NULL THEN 'product_id'
                    WHEN quantity IS NULL THEN 'quantity' WHEN unit_price IS NULL THEN 'unit_price'
               END AS missing,
               order_id NOT IN (SELECT id FROM o WHERE broken IS NULL) AS no_order,
               product_id NOT IN (SELECT id FROM p WHERE broken IS NULL) AS no_product
        FROM order_items))
SELECT table_name, id, broken AS "constraint", column_name
FROM (FROM c UNION ALL FROM p UNION ALL FROM o UNION ALL FROM i) WHERE broken IS NOT NULL
"""
