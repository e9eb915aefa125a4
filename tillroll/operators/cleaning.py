"""Cleaning raw invoice lines and the time anchors derived from them.

The four cleaning steps run in a fixed order because the funnel counts of
:mod:`tillroll.operators.profiling` depend on it:

1. drop exact repeats (all columns but ``row_order`` equal, nulls equal),
   keeping the earliest line in file order;
2. drop lines without a customer;
3. drop cancellations (``InvoiceNo`` starting with an upper-case ``C``);
4. keep lines with positive quantity and price.

Steps 2-4 test only columns that take part in the repeat comparison, so all
copies of a line pass or fail together. Catalyst therefore pushes those
filters below the de-duplication aggregate and into the Parquet scan, and the
shuffle only carries lines that can survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import MONEY, starts_with_prefix

ORDER_COLUMN = "row_order"
CANCEL_PREFIX = "C"
#: Both, since many lines may lack one of them.
DEALT_BY = ("CustomerID", "InvoiceNo")


def comparison_columns(df: DataFrame, order_col: str = ORDER_COLUMN) -> list[str]:
    """Columns that decide whether two lines are repeats: all but the file position."""
    return [c for c in df.columns if c != order_col]


def drop_duplicate_lines(raw: DataFrame, order_col: str = ORDER_COLUMN, by: Sequence[str] = DEALT_BY) -> DataFrame:
    """Keep the first line (smallest ``order_col``) of every group of identical lines.

    Lines are dealt out to tasks by the columns ``by`` first. Copies still meet, nothing has to be
    aggregated before the shuffle, where nearly all lines differ, and neighbouring lines of an invoice stay
    together and compress well. Aggregates whose keys include ``by`` go on from there without a shuffle.
    """
    keys = comparison_columns(raw, order_col)
    return raw.repartition(*by).groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(*raw.columns)


def drop_anonymous(df: DataFrame) -> DataFrame:
    """Drop guest lines (null ``CustomerID``); a null ``Description`` stays."""
    return df.where(F.col("CustomerID").isNotNull())


def drop_cancelled(df: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Drop cancellations: case-sensitive prefix; a null ``InvoiceNo`` is kept."""
    return df.where(~starts_with_prefix("InvoiceNo", prefix))


def drop_non_positive(df: DataFrame) -> DataFrame:
    """Keep lines with ``Quantity > 0`` and ``UnitPrice > 0``."""
    return df.where((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))


def derive_line_totals(df: DataFrame) -> DataFrame:
    """Add ``TotalPrice = Quantity x UnitPrice`` as an exact decimal."""
    return df.withColumn("TotalPrice", (F.col("Quantity") * F.col("UnitPrice")).cast(MONEY))


def clean_lines(raw: DataFrame, prefix: str = CANCEL_PREFIX, by: Sequence[str] = DEALT_BY) -> DataFrame:
    """Raw invoice lines to clean sale lines with a line total (all four steps), dealt out to tasks by the columns ``by``."""
    return derive_line_totals(drop_non_positive(drop_cancelled(drop_anonymous(
        drop_duplicate_lines(raw, by=by)), prefix)))


def filter_market(tx: DataFrame, country: str | None = "United Kingdom") -> DataFrame:
    """Restrict to one invoice country (exact text); ``None`` keeps every country."""
    return tx if country is None else tx.where(F.col("Country") == F.lit(country))


# ---------------------------------------------------------------- time anchors

def last_sale(tx: DataFrame) -> Column:
    """Latest ``InvoiceDate`` of ``tx`` as a scalar subquery (no join, no collect)."""
    return tx.select(F.max("InvoiceDate")).scalar()


def snapshot_time(tx: DataFrame) -> Column:
    """RFM reference time: the last sale plus exactly one day."""
    return last_sale(tx) + F.expr("INTERVAL 1 DAY")


def split_time(tx: DataFrame, months: int = 3) -> Column:
    """History/future boundary: the last sale minus calendar months.

    The time of day is kept and a day missing from the target month becomes
    that month's last day (31 May gives 28 or 29 February).
    """
    return last_sale(tx) - F.expr(f"INTERVAL {int(months)} MONTHS")


def time_anchors(tx: DataFrame, months: int = 3) -> DataFrame:
    """One row: ``last_sale``, ``snapshot`` and ``split`` (all null for empty input)."""
    last = F.max("InvoiceDate")
    return tx.agg(last.alias("last_sale")).select(
        "last_sale",
        (F.col("last_sale") + F.expr("INTERVAL 1 DAY")).alias("snapshot"),
        (F.col("last_sale") - F.expr(f"INTERVAL {int(months)} MONTHS")).alias("split"),
    )


def is_history(split: Column) -> Column:
    return F.col("InvoiceDate") < split


def history_future_split(tx: DataFrame, months: int = 3) -> DataFrame:
    """Label each clean line 'history' (before the split) or 'future' (at or after it)."""
    split = split_time(tx, months)
    period = F.when(is_history(split), F.lit("history")).otherwise(F.lit("future"))
    return tx.select(ORDER_COLUMN, period.alias("period"))


def history_lines(tx: DataFrame, split: Column) -> DataFrame:
    return tx.where(is_history(split))


def future_lines(tx: DataFrame, split: Column) -> DataFrame:
    return tx.where(F.col("InvoiceDate") >= split)
