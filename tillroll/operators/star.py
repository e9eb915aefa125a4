"""Star-schema warehouse tables built from the clean lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import weekday_monday0


def dim_customer(tx: DataFrame) -> DataFrame:
    """Distinct (customer, invoice country) pairs; a customer can have several rows."""
    return tx.select("CustomerID", "Country").distinct()


def dim_product(tx: DataFrame) -> DataFrame:
    """One row per ``StockCode`` with the description and price of its first clean line.

    ``min_by`` is partially aggregated, so a very common code (postage, say)
    does not pile its lines into one task.
    """
    first = F.min_by(F.struct("Description", "UnitPrice"), "row_order").alias("_first")
    return tx.groupBy("StockCode").agg(first).select(
        "StockCode", F.col("_first.Description").alias("Description"),
        F.col("_first.UnitPrice").alias("UnitPrice"))


def dim_time(tx: DataFrame) -> DataFrame:
    """Calendar days with clean sales, with year, quarter, month and weekday (Monday = 0)."""
    days = tx.select(F.to_date("InvoiceDate").alias("Date")).distinct()
    return days.select(
        "Date", F.year("Date").cast("int").alias("Year"), F.quarter("Date").cast("int").alias("Quarter"),
        F.month("Date").cast("int").alias("Month"), weekday_monday0("Date").alias("DayOfWeek"))


def fact_sales(tx: DataFrame) -> DataFrame:
    """One row per clean line; country, unit price, description and time of day dropped."""
    return tx.select("InvoiceNo", "StockCode", "CustomerID", "Quantity", "TotalPrice",
                     F.to_date("InvoiceDate").alias("Date"))
