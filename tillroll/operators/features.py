"""Recency, frequency and monetary (RFM) features and the future-spend training set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import MONEY, money_sum, whole_days_between
from tillroll.operators.cleaning import future_lines, history_lines, snapshot_time, split_time


def _rfm(lines: DataFrame, anchor: Column) -> DataFrame:
    # One distinct aggregate plus plain ones: Spark first aggregates on
    # (CustomerID, InvoiceNo) map-side, so a customer with a tenth of all lines
    # reaches the final stage as one partial row per invoice and task.
    agg = lines.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("_last"),
        F.count_distinct("InvoiceNo").alias("Frequency"),
        money_sum("TotalPrice").alias("Monetary"))
    return agg.select("CustomerID", whole_days_between("_last", anchor).alias("Recency"),
                      "Frequency", "Monetary")


def customer_rfm(tx: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """RFM per customer over all clean lines, recency measured to the snapshot.

    Recency counts whole elapsed days (at least 1 with the default snapshot),
    Frequency distinct non-null invoices, Monetary the exact spend.
    """
    return _rfm(tx, snapshot if snapshot is not None else snapshot_time(tx))


def rfm_as_of(tx: DataFrame, split: Column | None = None, months: int = 3) -> DataFrame:
    """RFM measured on history lines only, recency to the split time."""
    split = split if split is not None else split_time(tx, months)
    return _rfm(history_lines(tx, split), split)


def future_spend(tx: DataFrame, split: Column | None = None, months: int = 3) -> DataFrame:
    """Spend per customer from the split time onward."""
    split = split if split is not None else split_time(tx, months)
    return future_lines(tx, split).groupBy("CustomerID").agg(
        money_sum("TotalPrice").alias("FutureSpend"))


def clv_dataset(tx: DataFrame, months: int = 3) -> DataFrame:
    """As-of RFM joined to later spend (0 when none); new customers are excluded.

    Both sides are aggregates keyed by ``CustomerID``; the join reuses their
    hash partitioning, so it adds no shuffle of its own.
    """
    split = split_time(tx, months)
    past = rfm_as_of(tx, split)
    later = future_spend(tx, split)
    return past.join(later, "CustomerID", "left").select(
        "CustomerID", "Recency", "Frequency", "Monetary",
        F.coalesce(F.col("FutureSpend"), F.lit(0).cast(MONEY)).cast(MONEY).alias("FutureSpend"))
