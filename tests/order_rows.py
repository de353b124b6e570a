"""Small order tables for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ordermill.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


def frames(spark, customers=(), products=(), orders=(), items=()):
    """The four order tables from tuples in declared column order."""
    return {
        "customers": spark.createDataFrame(list(customers), CUSTOMERS.schema),
        "products": spark.createDataFrame(list(products), PRODUCTS.schema),
        "order_headers": spark.createDataFrame(list(orders), ORDERS.schema),
        "order_items": spark.createDataFrame(list(items), ORDER_ITEMS.schema),
    }


TEST_CUSTOMER = (1, "Test User", "test@example.com", ts("2024-01-01 00:00:00"))
TEST_PRODUCT = (1, "Widget", "Electronics", money("10.00"))
