"""Jobs: revenue reports over the clean lines and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import reports as R
from tillroll.operators import star as S
from tillroll.operators.features import customer_rfm
from tillroll.plans.cleaning import clean, with_clean

STAR_MONTHLY_REVENUE_SQL = with_clean("""
SELECT t.Year, t.Month, CAST(sum(f.TotalPrice) AS DECIMAL(38,3)) AS revenue,
       printf('%04d-%02d', t.Year, t.Month) AS label
FROM fact f JOIN dim_time t USING (Date)
GROUP BY t.Year, t.Month ORDER BY t.Year, t.Month""")

STAR_TOP_COUNTRIES_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country ASC NULLS LAST) AS INTEGER) AS rank, country, revenue
FROM (SELECT c.Country AS country, CAST(sum(f.TotalPrice) AS DECIMAL(38,3)) AS revenue
      FROM fact f JOIN dim_customer c USING (CustomerID) GROUP BY c.Country)
QUALIFY rank <= 10""")

STAR_TOP_PRODUCTS_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product ASC) AS INTEGER) AS rank, product, revenue
FROM (SELECT d.Description AS product, CAST(sum(f.TotalPrice) AS DECIMAL(38,3)) AS revenue
      FROM fact f JOIN dim_product d USING (StockCode) WHERE d.Description IS NOT NULL GROUP BY d.Description)
QUALIFY rank <= 10""")

STAR_QUARTER_BY_COUNTRY_SQL = with_clean("""
SELECT c.Country, CAST(sum(f.TotalPrice) AS DECIMAL(38,3)) AS revenue
FROM fact f JOIN dim_time t USING (Date) JOIN dim_customer c USING (CustomerID)
WHERE t.Quarter = 4 GROUP BY c.Country""")

MONTHLY_REVENUE_SQL = with_clean("""
SELECT strftime(InvoiceDate, '%Y-%m') AS Month, CAST(sum(TotalPrice) AS DECIMAL(38,3)) AS revenue
FROM clean GROUP BY 1""")

REVENUE_BY_WEEKDAY_SQL = with_clean("""
SELECT CAST(isodow(InvoiceDate) - 1 AS INTEGER) AS weekday, dayname(InvoiceDate) AS day_name,
       CAST(sum(TotalPrice) AS DECIMAL(38,3)) AS revenue
FROM clean GROUP BY 1, 2""")

REVENUE_BY_HOUR_SQL = with_clean("""
SELECT CAST(hour(InvoiceDate) AS INTEGER) AS hour, CAST(sum(TotalPrice) AS DECIMAL(38,3)) AS revenue
FROM clean GROUP BY 1""")

CUSTOMER_KPIS_SQL = with_clean("""
SELECT CAST(sum(Monetary) AS DECIMAL(38,3)) AS total_revenue, count(*) AS customers,
       avg(CAST(Monetary AS DOUBLE)) AS avg_spend, avg(CAST(Frequency AS DOUBLE)) AS avg_frequency
FROM rfm""")

COUNTRY_SHARE_OF_TOP_TEN_SQL = with_clean(""",
top_ten AS (
  SELECT country, revenue FROM (
    SELECT c.Country AS country, CAST(sum(f.TotalPrice) AS DECIMAL(38,3)) AS revenue
    FROM fact f JOIN dim_customer c USING (CustomerID) GROUP BY c.Country)
  ORDER BY revenue DESC, country ASC NULLS LAST LIMIT 10)
SELECT country, revenue, CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER () AS share FROM top_ten""")

TOP_COUNTRIES_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country ASC) AS INTEGER) AS rank, country, revenue
FROM (SELECT Country AS country, CAST(sum(TotalPrice) AS DECIMAL(38,3)) AS revenue
      FROM clean WHERE Country IS NOT NULL GROUP BY Country)
QUALIFY rank <= 10""")

TOP_PRODUCTS_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product ASC) AS INTEGER) AS rank, product, revenue
FROM (SELECT Description AS product, CAST(sum(TotalPrice) AS DECIMAL(38,3)) AS revenue
      FROM clean WHERE Description IS NOT NULL GROUP BY Description)
QUALIFY rank <= 10""")

CUSTOMER_IDS_SQL = with_clean("""
SELECT row_number() OVER (ORDER BY CustomerID) AS position, CustomerID
FROM (SELECT DISTINCT CustomerID FROM rfm WHERE CustomerID IS NOT NULL) ORDER BY position""")


def _star(spark: SparkSession, tables_dir: str):
    tx = clean(spark, tables_dir)
    return tx, S.fact_sales(tx)


def star_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue through the fact table and the date dimension."""
    tx, fact = _star(spark, tables_dir)
    return R.star_monthly_revenue(fact, S.dim_time(tx))


def star_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten countries through the customer dimension (fan-out kept)."""
    tx, fact = _star(spark, tables_dir)
    return R.star_top_countries(fact, S.dim_customer(tx))


def star_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten products named by the product dimension."""
    tx, fact = _star(spark, tables_dir)
    return R.star_top_products(fact, S.dim_product(tx))


def star_quarter_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourth-quarter revenue per country through a three-table star join."""
    tx, fact = _star(spark, tables_dir)
    return R.star_quarter_by_country(fact, S.dim_time(tx), S.dim_customer(tx), quarter=4)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month from the clean lines."""
    return R.monthly_revenue(clean(spark, tables_dir))


def revenue_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per day of the week."""
    return R.revenue_by_weekday(clean(spark, tables_dir))


def revenue_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per hour of the day."""
    return R.revenue_by_hour(clean(spark, tables_dir))


def customer_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline dashboard figures over customers."""
    return R.customer_kpis(customer_rfm(clean(spark, tables_dir)))


def country_share_of_top_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each top-ten country's share of the top-ten revenue."""
    return R.country_share(star_top_countries(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten countries by each line's own country."""
    return R.top_countries(clean(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten products by each line's own description."""
    return R.top_products(clean(spark, tables_dir))


def customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted customer ids for the dashboard selector."""
    return R.customer_ids(customer_rfm(clean(spark, tables_dir)))
