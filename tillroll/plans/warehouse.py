"""Jobs: star-schema tables, RFM features and the future-spend training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import features as FE
from tillroll.operators import reports as R
from tillroll.operators import star as S
from tillroll.plans.cleaning import clean, with_clean

DIM_CUSTOMER_SQL = with_clean("\nSELECT CustomerID, Country FROM dim_customer")

DIM_PRODUCT_SQL = with_clean("\nSELECT StockCode, Description, UnitPrice FROM dim_product")

DIM_TIME_SQL = with_clean("\nSELECT Date, Year, Quarter, Month, DayOfWeek FROM dim_time")

FACT_SALES_SQL = with_clean("\nSELECT InvoiceNo, StockCode, CustomerID, Quantity, TotalPrice, Date FROM fact")

CUSTOMER_RFM_SQL = with_clean("\nSELECT CustomerID, Recency, Frequency, Monetary FROM rfm")

RFM_AS_OF_SPLIT_SQL = with_clean("\nSELECT CustomerID, Recency, Frequency, Monetary FROM rfm_as_of")

FUTURE_SPEND_SQL = with_clean("\nSELECT CustomerID, FutureSpend FROM future")

CLV_DATASET_SQL = with_clean("\nSELECT CustomerID, Recency, Frequency, Monetary, FutureSpend FROM clv")

CUSTOMER_ITEMS_SQL = with_clean("\nSELECT CustomerID, item FROM customer_items")

FACT_PREVIEW_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY InvoiceNo NULLS FIRST, StockCode NULLS FIRST, CustomerID NULLS FIRST,
                                  Quantity NULLS FIRST, TotalPrice NULLS FIRST, Date NULLS FIRST) AS INTEGER) AS rank,
       InvoiceNo, StockCode, CustomerID, Quantity, TotalPrice, Date
FROM fact
QUALIFY rank <= 100""")


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension: distinct (customer, invoice country) pairs."""
    return S.dim_customer(clean(spark, tables_dir))


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension: first clean description and price per stock code."""
    return S.dim_product(clean(spark, tables_dir))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension over the days with clean sales."""
    return S.dim_time(clean(spark, tables_dir))


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact: one row per clean line with its date."""
    return S.fact_sales(clean(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer over the full history."""
    return FE.customer_rfm(clean(spark, tables_dir))


def rfm_as_of_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM on history lines, measured to the split time."""
    return FE.rfm_as_of(clean(spark, tables_dir))


def future_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per customer from the split time onward."""
    return FE.future_spend(clean(spark, tables_dir))


def clv_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of RFM with later spend (0 when none)."""
    return FE.clv_dataset(clean(spark, tables_dir))


def customer_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dimension descriptions bought per customer."""
    tx = clean(spark, tables_dir)
    return R.customer_items(S.fact_sales(tx), S.dim_product(tx))


def fact_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 fact rows in a repeatable order."""
    return R.fact_preview(S.fact_sales(clean(spark, tables_dir)))
