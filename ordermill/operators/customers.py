"""Customers over time: accounts of the same person, and who orders again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import EXCLUDED_STATUS, is_live, revenue_sum


def same_email(email: Column) -> Column:
    """The e-mail address without white space around it and in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.trim(email, F.lit(" \t\r\n"))), F.lit(""))


def account_owners(customers: DataFrame) -> DataFrame:
    """For each e-mail address of several accounts, the one that stays: id, name, created_at and ``email_key``.

    That is the account with the smallest id. What it lacks it takes from the next one that has it.
    """
    def first(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("id"))).alias(column)

    keyed = customers.withColumn("email_key", same_email(F.col("email"))).where("email_key is not null")
    return keyed.groupBy("email_key").agg(
        F.min("id").alias("id"), first("name"), first("created_at"), F.count(F.lit(1)).alias("accounts"),
    ).where("accounts > 1").drop("accounts")


def merged_accounts(customers: DataFrame, owners: DataFrame) -> DataFrame:
    """Every account that goes, and the account that it goes into: customer_id and merged_into."""
    into = owners.select("email_key", F.col("id").alias("merged_into"))
    return (customers.select(F.col("id").alias("customer_id"), same_email(F.col("email")).alias("email_key"))
            .join(into, "email_key").where("customer_id <> merged_into").select("customer_id", "merged_into"))


def remaining_customers(customers: DataFrame, owners: DataFrame, merged: DataFrame) -> DataFrame:
    """The customers without the accounts that go; owners with what they took over."""
    taken = owners.select("id", F.col("name").alias("_name"), F.col("created_at").alias("_created_at"))
    kept = customers.join(merged.select(F.col("customer_id").alias("id")), "id", "left_anti").join(taken, "id", "left")
    return kept.select("id", F.coalesce("name", "_name").alias("name"), "email",
                       F.coalesce("created_at", "_created_at").alias("created_at"))


def moved_orders(orders: DataFrame, merged: DataFrame) -> DataFrame:
    """The orders, those of merged accounts under the account that stays."""
    return orders.join(merged, "customer_id", "left").select(
        "id", F.coalesce("merged_into", "customer_id").alias("customer_id"), "status", "created_at")


def inactive_customers(customers: DataFrame, orders: DataFrame, since) -> DataFrame:
    """Ids of the customers without an order placed at or after ``since``."""
    active = orders.where(F.col("created_at") >= F.lit(since).cast("timestamp_ntz")).select(
        F.col("customer_id").alias("id"))
    return customers.select("id").distinct().join(active, "id", "left_anti")


def erased(rows: DataFrame, ids: DataFrame, key: str = "id", name: str = "name", email: str = "email") -> DataFrame:
    """``rows`` with the names and e-mail addresses of the customers ``ids`` made unrecognizable.

    The new address is the customer's id under a domain that can't exist, so it is unique.
    """
    gone = ids.select(F.col("id").alias(key), F.lit(True).alias("_gone"))
    marked = rows.join(gone, key, "left")
    address = F.concat(F.lit("erased-"), F.col(key).cast("string"), F.lit("@erased.invalid"))
    return marked.withColumns({
        name: F.when(F.col("_gone"), F.lit("Erased customer")).otherwise(F.col(name)),
        email: F.when(F.col("_gone"), address).otherwise(F.col(email)),
    }).select(*rows.columns)


def retention(orders: DataFrame, totals: DataFrame, excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    """Customers and revenue by the month of a customer's first live order and the months since.

    Orders are summed per customer and month before anything else, so a customer with very many
    orders brings one row a month.
    """
    live = orders.where(is_live(F.col("status"), excluded_status)
                        & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    monthly = (live.select(F.col("id").alias("order_id"), "customer_id", F.trunc("created_at", "month").alias("month"))
               .join(totals.select("order_id", "total"), "order_id", "left")
               .groupBy("customer_id", "month").agg(F.sum("total").alias("total")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = ((F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month")).cast("int")
    return monthly.withColumn("first_month", first).groupBy("first_month", since.alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), revenue_sum(F.col("total")).alias("revenue"))
