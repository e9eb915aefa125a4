"""Revenue reports over the clean lines and over the star schema.

Star-schema reports aggregate the fact table by the join key before joining a
dimension. Summation distributes over the join, so the result is the same, but
the join sees one row per key instead of one per line and the skew of a hot
customer or day disappears in the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import (
    as_double, month_label, money_sum, weekday_monday0, weekday_name)
from tillroll.functions.ranking import top_k, with_global_position


def _revenue_by(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(money_sum("TotalPrice").alias("revenue"))


# ------------------------------------------------------------ star-schema joins

def star_monthly_revenue(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Revenue per (Year, Month) through the date dimension, ascending, with a 'YYYY-MM' label."""
    per_day = _revenue_by(fact, "Date")
    joined = per_day.join(dim_time.select("Date", "Year", "Month"), "Date")
    monthly = joined.groupBy("Year", "Month").agg(money_sum("revenue").alias("revenue"))
    label = F.format_string("%04d-%02d", F.col("Year"), F.col("Month"))
    return monthly.select("Year", "Month", "revenue", label.alias("label")).orderBy("Year", "Month")


def star_top_countries(fact: DataFrame, dim_customer: DataFrame, n: int = 10) -> DataFrame:
    """Top countries through the customer dimension; a customer's spend counts in each of its countries."""
    per_customer = _revenue_by(fact, "CustomerID")
    joined = per_customer.join(dim_customer, "CustomerID")
    by_country = joined.groupBy(F.col("Country").alias("country")).agg(
        money_sum("revenue").alias("revenue"))
    return top_k(by_country, [F.desc("revenue"), F.asc_nulls_last("country")], n)


def star_top_products(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """Top products named by the dimension's description (null descriptions dropped)."""
    per_code = _revenue_by(fact, "StockCode")
    joined = per_code.join(dim_product.where(F.col("Description").isNotNull()), "StockCode")
    by_name = joined.groupBy(F.col("Description").alias("product")).agg(
        money_sum("revenue").alias("revenue"))
    return top_k(by_name, [F.desc("revenue"), F.asc("product")], n)


def customer_items(fact: DataFrame, dim_product: DataFrame,
                   customer_id: int | None = None) -> DataFrame:
    """Distinct dimension descriptions each customer bought, in any country.

    Null and empty descriptions are dropped; text is compared exactly.
    ``customer_id`` narrows it to one customer (a pushed-down filter).
    """
    owned = fact.select("CustomerID", "StockCode")
    if customer_id is not None:
        owned = owned.where(F.col("CustomerID") == F.lit(customer_id))
    names = dim_product.select("StockCode", F.col("Description").alias("item")).where(
        F.col("item").isNotNull() & (F.col("item") != F.lit("")))
    return owned.distinct().join(names, "StockCode").select("CustomerID", "item").distinct()


def star_quarter_by_country(fact: DataFrame, dim_time: DataFrame, dim_customer: DataFrame,
                            quarter: int = 4) -> DataFrame:
    """Revenue of one calendar quarter (all years) per country, with the customer fan-out."""
    per_day_customer = _revenue_by(fact, "Date", "CustomerID")
    days = dim_time.where(F.col("Quarter") == F.lit(quarter)).select("Date")
    in_quarter = per_day_customer.join(days, "Date")
    per_customer = in_quarter.groupBy("CustomerID").agg(money_sum("revenue").alias("revenue"))
    joined = per_customer.join(dim_customer, "CustomerID")
    return joined.groupBy("Country").agg(money_sum("revenue").alias("revenue"))


def fact_preview(fact: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` fact rows in ascending order of every column, nulls first, ranked."""
    order = [F.asc_nulls_first(c) for c in
             ["InvoiceNo", "StockCode", "CustomerID", "Quantity", "TotalPrice", "Date"]]
    return top_k(fact, order, n)


# ------------------------------------------------------------ line-level reports

def monthly_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per 'YYYY-MM' of the invoice time; months without sales are absent."""
    return _revenue_by(tx, month_label("InvoiceDate").alias("Month"))


def revenue_by_weekday(tx: DataFrame) -> DataFrame:
    """Revenue per weekday (Monday = 0) with its English name."""
    per_day = _revenue_by(tx, weekday_monday0("InvoiceDate").alias("weekday"))
    return per_day.select("weekday", weekday_name("weekday").alias("day_name"), "revenue")


def revenue_by_hour(tx: DataFrame) -> DataFrame:
    """Revenue per hour of day (0-23) that has sales."""
    return _revenue_by(tx, F.hour("InvoiceDate").cast("int").alias("hour"))


def top_countries(tx: DataFrame, n: int = 10) -> DataFrame:
    """Top countries by each line's own country; every line counts once."""
    by_country = _revenue_by(tx.where(F.col("Country").isNotNull()), F.col("Country").alias("country"))
    return top_k(by_country, [F.desc("revenue"), F.asc("country")], n)


def top_products(tx: DataFrame, n: int = 10) -> DataFrame:
    """Top products by each line's own description (exact text, null dropped)."""
    by_name = _revenue_by(tx.where(F.col("Description").isNotNull()),
                          F.col("Description").alias("product"))
    return top_k(by_name, [F.desc("revenue"), F.asc("product")], n)


def customer_kpis(rfm: DataFrame) -> DataFrame:
    """Total revenue, customer count, mean spend and mean frequency."""
    return rfm.agg(money_sum("Monetary").alias("total_revenue"),
                   F.count(F.lit(1)).alias("customers"),
                   F.avg(as_double("Monetary")).alias("avg_spend"),
                   F.avg(as_double("Frequency")).alias("avg_frequency"))


def country_share(top: DataFrame) -> DataFrame:
    """Each listed country's share of the listed revenue (the pie of the top ten).

    The input is the ten-row top list, so the unpartitioned window is tiny.
    """
    total = F.sum(as_double("revenue")).over(Window.partitionBy())
    return top.select("country", "revenue", (as_double("revenue") / total).alias("share"))


def customer_ids(rfm: DataFrame) -> DataFrame:
    """Sorted distinct customer ids with their 1-based position."""
    ids = rfm.select("CustomerID").where(F.col("CustomerID").isNotNull()).distinct()
    ranked = with_global_position(ids, [F.asc("CustomerID")])
    return ranked.select("position", "CustomerID").orderBy("position")
