"""Reference SQL for the channel feed jobs in :mod:`ordermill.plans.channel`.

Plain SQL over the input tables registered as views under their own names.
The order-time rule is spelled out with a regular expression and date casts,
independently of the Spark column expression, so the tests compare two
separate statements of the same rule.
"""

from __future__ import annotations

_L = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
      r"(?:(T|[ ])([0-9]{2}):([0-9]{2}):([0-9]{2})(?:[.]([0-9]{1,9}))?"
      r"(Z|[+-][0-9]{2}:[0-9]{2})?)?\z")


def _g(i: int) -> str:
    return f"regexp_extract(order_created_at, '{_L}', {i})"


# The fields of the order time text, one column each, beside the record.
_FIELDS = f"""
SELECT *, regexp_matches(order_created_at, '{_L}') AS _ok,
       {_g(1)} AS _y, {_g(2)} AS _mo, {_g(3)} AS _d, {_g(4)} AS _sep,
       {_g(5)} AS _h, {_g(6)} AS _mi, {_g(7)} AS _s, {_g(8)} AS _fr, {_g(9)} AS _z
FROM (SELECT DISTINCT * FROM staging_feed)
"""

_PARSED = """
CASE WHEN _ok AND CAST(_y AS INT) >= 1
          AND (_z = '' OR _sep = 'T')
          AND (_sep = '' OR (CAST(_h AS INT) < 24 AND CAST(_mi AS INT) < 60
                             AND CAST(_s AS INT) < 60))
          AND (_z IN ('', 'Z') OR (CAST(substr(_z, 2, 2) AS INT) <= 18
                                   AND CAST(substr(_z, 5, 2) AS INT) < 60))
     THEN CAST(TRY_CAST(_y || '-' || _mo || '-' || _d AS DATE) AS TIMESTAMP)
          + to_microseconds(
              CASE WHEN _sep = '' THEN 0
                   ELSE ((CAST(_h AS BIGINT) * 60 + CAST(_mi AS BIGINT)) * 60
                         + CAST(_s AS BIGINT)) * 1000000
                        + CAST(rpad(substr(_fr, 1, 6), 6, '0') AS BIGINT) END
              - CASE WHEN _z IN ('', 'Z') THEN 0
                     ELSE (CASE WHEN substr(_z, 1, 1) = '-' THEN -1 ELSE 1 END)
                          * (CAST(substr(_z, 2, 2) AS BIGINT) * 60
                             + CAST(substr(_z, 5, 2) AS BIGINT)) * 60000000 END)
END
"""

CONFORM_STAGING_FEED_SQL = f"""
SELECT id, order_id, order_item_id, customer_id, product_id, quantity, unit_price,
       order_status, {_PARSED} AS order_created_at, load_ts,
       COALESCE(is_valid, TRUE) AS is_valid
FROM ({_FIELDS})
"""

FEED_ORDER_TOTALS_SQL = f"""
SELECT order_id, line_count, subtotal,
       CAST(subtotal * 0.085 AS DECIMAL(22,5)) AS tax,
       CAST(subtotal * 1.085 AS DECIMAL(23,5)) AS total
FROM (SELECT order_id, COUNT(*) AS line_count,
             CAST(SUM(quantity * unit_price) AS DECIMAL(18,2)) AS subtotal
      FROM ({CONFORM_STAGING_FEED_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id)
"""

FEED_DAILY_ORDER_SUMMARY_SQL = f"""
WITH c AS ({CONFORM_STAGING_FEED_SQL}), t AS ({FEED_ORDER_TOTALS_SQL}),
     o AS (SELECT DISTINCT order_id, order_status, order_created_at FROM c
           WHERE order_id IS NOT NULL AND order_status <> 'cancelled')
SELECT CAST(o.order_created_at AS DATE) AS date, COUNT(*) AS order_count,
       CAST(SUM(t.total) AS DECIMAL(33,5)) AS total_revenue,
       CAST(CAST(SUM(t.total) AS DECIMAL(33,5)) AS DOUBLE) / NULLIF(COUNT(t.total), 0)
         AS avg_order_value
FROM o JOIN t ON t.order_id = o.order_id
GROUP BY 1
"""

_FLAGGED = f"""
SELECT *, is_valid AS arrived_valid,
       CASE WHEN order_id IS NULL OR unit_price <= 0 OR quantity <= 0 THEN FALSE
            ELSE is_valid END AS valid_now
FROM ({CONFORM_STAGING_FEED_SQL})
"""

FEED_QUARANTINED_RECORDS_SQL = f"""
SELECT id, order_id, order_item_id, product_id, quantity, unit_price, load_ts,
       list_filter([CASE WHEN NOT arrived_valid THEN 'arrived_invalid' END,
                    CASE WHEN order_id IS NULL THEN 'order_id_null' END,
                    CASE WHEN unit_price <= 0 THEN 'unit_price_not_positive' END,
                    CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM ({_FLAGGED}) WHERE NOT valid_now
"""

FEED_UNPARSED_ORDER_TIMES_SQL = f"""
SELECT id, order_id, order_created_at, load_ts
FROM (SELECT id, order_id, order_created_at, load_ts, {_PARSED} AS parsed FROM ({_FIELDS}))
WHERE order_created_at IS NOT NULL AND parsed IS NULL
"""

LATE_FEED_RECORDS_SQL = f"""
SELECT id, order_id, order_date, load_ts, hours_late
FROM (SELECT id, order_id, CAST(order_created_at AS DATE) AS order_date, load_ts,
             CAST(epoch_us(load_ts)
                  - epoch_us(CAST(CAST(order_created_at AS DATE) + 1 AS TIMESTAMP))
                  AS DOUBLE) / 3600000000 AS hours_late
      FROM ({CONFORM_STAGING_FEED_SQL}) WHERE order_created_at IS NOT NULL)
WHERE hours_late > 48
"""

FEED_REPORTING_ORDERS_SQL = f"""
WITH h AS (SELECT DISTINCT order_id, customer_id, order_status, order_created_at
           FROM ({_FLAGGED}) WHERE valid_now AND order_status <> 'cancelled'),
     t AS ({FEED_ORDER_TOTALS_SQL})
SELECT h.order_id, h.customer_id, c.name AS customer_name, c.email AS customer_email,
       h.order_status, h.order_created_at, t.line_count, t.subtotal, t.tax, t.total
FROM h JOIN t ON t.order_id = h.order_id JOIN customers c ON c.id = h.customer_id
"""

# Rows of the channel's staging candidates that break a required column or key.
_FEED_BLOCKED = f"""
SELECT (SELECT COUNT(*) FROM ({_FLAGGED}) WHERE valid_now
        AND (order_id IS NULL OR order_item_id IS NULL OR customer_id IS NULL
             OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
             OR order_status IS NULL OR order_created_at IS NULL))
     + (SELECT COUNT(*) FROM ({FEED_REPORTING_ORDERS_SQL})
        WHERE customer_name IS NULL OR customer_email IS NULL OR order_status IS NULL
           OR order_created_at IS NULL OR subtotal IS NULL OR tax IS NULL OR total IS NULL)
     + (SELECT COUNT(*) FROM (SELECT order_id FROM ({FEED_REPORTING_ORDERS_SQL})
                              GROUP BY order_id HAVING COUNT(*) > 1))
  AS blocked
"""

STAGE_FEED_LINES_SQL = f"""
WITH f AS ({_FLAGGED}), b AS ({_FEED_BLOCKED})
SELECT COUNT(*) AS raw_count, COUNT(*) FILTER (WHERE valid_now) AS clean_count,
       COUNT(*) FILTER (WHERE NOT valid_now) AS invalid_count,
       ANY_VALUE(b.blocked) = 0 AS committed
FROM f, b
"""


STREAM_STAGE_FEED_SQL = f"""
SELECT id, order_id, order_item_id, customer_id, product_id, quantity, unit_price,
       order_status, order_created_at
FROM ({_FLAGGED}) WHERE valid_now
"""

STREAM_FEED_LOAD_COUNTS_SQL = f"""
SELECT CAST(load_ts AS DATE) AS load_date, COUNT(*) AS raw_count,
       COUNT(*) FILTER (WHERE valid_now) AS clean_count,
       COUNT(*) FILTER (WHERE NOT valid_now) AS invalid_count
FROM ({_FLAGGED}) GROUP BY 1
"""

STREAM_FEED_DAILY_REVENUE_SQL = f"""
WITH k AS (
  SELECT order_id, order_status, order_created_at,
         CAST(CAST(SUM(quantity * unit_price) AS DECIMAL(18,2)) * 1.085 AS DECIMAL(23,5)) AS total
  FROM ({CONFORM_STAGING_FEED_SQL})
  WHERE order_created_at IS NOT NULL AND order_id IS NOT NULL
    AND epoch_us(load_ts)
        - epoch_us(CAST(CAST(order_created_at AS DATE) + 1 AS TIMESTAMP)) <= 48 * 3600000000
  GROUP BY 1, 2, 3)
SELECT CAST(order_created_at AS DATE) AS date, COUNT(*) AS order_count,
       CAST(SUM(total) AS DECIMAL(33,5)) AS total_revenue,
       CAST(CAST(SUM(total) AS DECIMAL(33,5)) AS DOUBLE) / NULLIF(COUNT(total), 0)
         AS avg_order_value
FROM k WHERE order_status <> 'cancelled' GROUP BY 1
"""


def channel_sql() -> dict[str, str]:
    """SQL of every channel job that has a fixed result, by job name."""
    return {
        "conform_staging_feed": CONFORM_STAGING_FEED_SQL,
        "feed_order_totals": FEED_ORDER_TOTALS_SQL,
        "feed_daily_order_summary": FEED_DAILY_ORDER_SUMMARY_SQL,
        "feed_quarantined_records": FEED_QUARANTINED_RECORDS_SQL,
        "feed_unparsed_order_times": FEED_UNPARSED_ORDER_TIMES_SQL,
        "late_feed_records": LATE_FEED_RECORDS_SQL,
        "feed_reporting_orders": FEED_REPORTING_ORDERS_SQL,
        "stage_feed_lines": STAGE_FEED_LINES_SQL,
        "stream_stage_feed": STREAM_STAGE_FEED_SQL,
        "stream_feed_load_counts": STREAM_FEED_LOAD_COUNTS_SQL,
        "stream_feed_order_totals": FEED_ORDER_TOTALS_SQL,
        "stream_feed_daily_revenue": STREAM_FEED_DAILY_REVENUE_SQL,
        "stream_feed_reporting_orders": FEED_REPORTING_ORDERS_SQL,
    }
