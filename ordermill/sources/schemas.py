"""Declared schemas of the order model.

Each table has an explicit ``StructType``, its key and the columns that must
hold a value. Parquet does not enforce keys or ``NOT NULL``, so the
constraint jobs in :mod:`ordermill.operators.constraints` check them instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
SUBTOTAL = T.DecimalType(18, 2)
TAX = T.DecimalType(22, 5)
TOTAL = T.DecimalType(23, 5)
REVENUE = T.DecimalType(33, 5)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """A table of the order model: columns, key and required columns."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()
    references: tuple[tuple[str, str, str], ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


CUSTOMERS = TableSpec(
    "customers",
    _struct(("id", T.LongType()), ("name", T.StringType()),
            ("email", T.StringType()), ("created_at", T.TimestampNTZType())),
    key=("id",),
    required=("id", "name", "email", "created_at"),
    unique=("email",),
)

PRODUCTS = TableSpec(
    "products",
    _struct(("id", T.LongType()), ("name", T.StringType()),
            ("category", T.StringType()), ("unit_price", MONEY)),
    key=("id",),
    required=("id", "name", "category", "unit_price"),
)

ORDERS = TableSpec(
    "order_headers",
    _struct(("id", T.LongType()), ("customer_id", T.LongType()),
            ("status", T.StringType()), ("created_at", T.TimestampNTZType())),
    key=("id",),
    required=("id", "customer_id", "status", "created_at"),
    references=(("customer_id", "customers", "id"),),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    _struct(("id", T.LongType()), ("order_id", T.LongType()),
            ("product_id", T.LongType()), ("quantity", T.LongType()),
            ("unit_price", MONEY)),
    key=("id",),
    required=("id", "order_id", "product_id", "quantity", "unit_price"),
    references=(("order_id", "order_headers", "id"),
                ("product_id", "products", "id")),
)

STAGING_FEED = TableSpec(
    "staging_feed",
    _struct(("id", T.LongType()), ("order_id", T.LongType()),
            ("order_item_id", T.LongType()), ("customer_id", T.LongType()),
            ("product_id", T.LongType()), ("quantity", T.LongType()),
            ("unit_price", MONEY), ("order_status", T.StringType()),
            ("order_created_at", T.StringType()),
            ("load_ts", T.TimestampNTZType()), ("is_valid", T.BooleanType())),
    key=("id",),
    required=("id", "load_ts"),
)

ORDER_HEADER_LOG = TableSpec(
    "order_header_log",
    _struct(("id", T.LongType()), ("order_id", T.LongType()), ("customer_id", T.LongType()),
            ("status", T.StringType()), ("created_at", T.TimestampNTZType()),
            ("arrived_at", T.TimestampNTZType())),
    key=("id",),
    required=("id", "arrived_at"),
)

ORDER_LINE_LOG = TableSpec(
    "order_line_log",
    _struct(("id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
            ("quantity", T.LongType()), ("unit_price", MONEY),
            ("arrived_at", T.TimestampNTZType())),
    key=("id",),
    required=("id", "arrived_at"),
)

ORDER_TOTALS = TableSpec(
    "order_totals",
    _struct(("order_id", T.LongType()), ("line_count", T.LongType()),
            ("subtotal", SUBTOTAL), ("tax", TAX), ("total", TOTAL)),
    key=("order_id",),
    required=("order_id", "line_count", "subtotal", "tax", "total"),
    references=(("order_id", "order_headers", "id"),),
)

DAILY_SUMMARY = TableSpec(
    "daily_order_summary",
    _struct(("date", T.DateType()), ("order_count", T.LongType()),
            ("total_revenue", REVENUE), ("avg_order_value", T.DoubleType())),
    key=("date",),
    required=("order_count", "total_revenue", "avg_order_value"),
)

_STAGING_LINE = (
    ("order_id", T.LongType()), ("order_item_id", T.LongType()),
    ("customer_id", T.LongType()), ("product_id", T.LongType()),
    ("quantity", T.LongType()), ("unit_price", MONEY),
    ("order_status", T.StringType()), ("order_created_at", T.TimestampNTZType()),
)

STAGING_RAW = TableSpec(
    "staging_raw",
    _struct(("id", T.LongType()), *_STAGING_LINE,
            ("load_ts", T.TimestampNTZType()), ("is_valid", T.BooleanType())),
    key=("id",),
    required=("id", "load_ts", "is_valid"),
)

STAGING_CLEAN = TableSpec(
    "staging_clean",
    _struct(("id", T.LongType()), *_STAGING_LINE),
    key=("id",),
    required=("id",) + tuple(n for n, _ in _STAGING_LINE),
)

REPORTING_ORDERS = TableSpec(
    "reporting_orders",
    _struct(("order_id", T.LongType()), ("customer_id", T.LongType()),
            ("customer_name", T.StringType()), ("customer_email", T.StringType()),
            ("order_status", T.StringType()),
            ("order_created_at", T.TimestampNTZType()),
            ("line_count", T.LongType()), ("subtotal", SUBTOTAL),
            ("tax", TAX), ("total", TOTAL)),
    key=("order_id",),
    required=("order_id", "customer_id", "customer_name", "customer_email",
              "order_status", "order_created_at", "line_count", "subtotal",
              "tax", "total"),
)

INPUT_TABLES = {s.name: s for s in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, STAGING_FEED)}

MODEL_TABLES = {
    s.name: s
    for s in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, ORDER_TOTALS, DAILY_SUMMARY,
              STAGING_RAW, STAGING_CLEAN, REPORTING_ORDERS)
}
