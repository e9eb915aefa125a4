"""Jobs: clean lines, time anchors and data-quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning as C
from tillroll.operators import profiling as P
from tillroll.operators.features import customer_rfm as rfm_op
from tillroll.sources.tables import invoice_lines

# Clean lines in SQL: de-duplicate, then the three row filters and the line total.
CLEAN_LINES_CTE = """
dedup AS (
  SELECT min(row_order) AS row_order, InvoiceNo, StockCode, Description, Quantity,
         InvoiceDate, UnitPrice, CustomerID, Country
  FROM invoice_lines
  GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
),
clean AS (
  SELECT row_order, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CustomerID, Country, CAST(Quantity * UnitPrice AS DECIMAL(38,3)) AS TotalPrice
  FROM dedup
  WHERE CustomerID IS NOT NULL
    AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
    AND Quantity > 0 AND UnitPrice > 0
),
anchors AS (
  SELECT max(InvoiceDate) AS last_sale,
         max(InvoiceDate) + INTERVAL 1 DAY AS snapshot,
         max(InvoiceDate) - INTERVAL 3 MONTH AS split
  FROM clean
),
rfm AS (
  SELECT CustomerID,
         CAST(floor(date_diff('second', max(InvoiceDate), (SELECT snapshot FROM anchors)) / 86400) AS BIGINT) AS Recency,
         count(DISTINCT InvoiceNo) AS Frequency,
         CAST(sum(TotalPrice) AS DECIMAL(38,3)) AS Monetary
  FROM clean GROUP BY CustomerID
),
rfm_as_of AS (
  SELECT CustomerID,
         CAST(floor(date_diff('second', max(InvoiceDate), (SELECT split FROM anchors)) / 86400) AS BIGINT) AS Recency,
         count(DISTINCT InvoiceNo) AS Frequency,
         CAST(sum(TotalPrice) AS DECIMAL(38,3)) AS Monetary
  FROM clean WHERE InvoiceDate < (SELECT split FROM anchors) GROUP BY CustomerID
),
future AS (
  SELECT CustomerID, CAST(sum(TotalPrice) AS DECIMAL(38,3)) AS FutureSpend
  FROM clean WHERE InvoiceDate >= (SELECT split FROM anchors) GROUP BY CustomerID
),
clv AS (
  SELECT p.CustomerID, p.Recency, p.Frequency, p.Monetary,
         CAST(coalesce(f.FutureSpend, 0) AS DECIMAL(38,3)) AS FutureSpend
  FROM rfm_as_of p LEFT JOIN future f USING (CustomerID)
),
dim_product AS (
  SELECT StockCode, arg_min_null(Description, row_order) AS Description, arg_min_null(UnitPrice, row_order) AS UnitPrice
  FROM clean GROUP BY StockCode
),
fact AS (
  SELECT InvoiceNo, StockCode, CustomerID, Quantity, TotalPrice, CAST(InvoiceDate AS DATE) AS Date FROM clean
),
dim_customer AS (SELECT DISTINCT CustomerID, Country FROM clean),
dim_time AS (
  SELECT Date, CAST(year(Date) AS INTEGER) AS Year, CAST(quarter(Date) AS INTEGER) AS Quarter,
         CAST(month(Date) AS INTEGER) AS Month, CAST(isodow(Date) - 1 AS INTEGER) AS DayOfWeek
  FROM (SELECT DISTINCT CAST(InvoiceDate AS DATE) AS Date FROM clean)
),
customer_items AS (
  SELECT DISTINCT f.CustomerID, d.Description AS item
  FROM fact f JOIN dim_product d USING (StockCode)
  WHERE d.Description IS NOT NULL AND d.Description <> ''
)
"""


def with_clean(body: str) -> str:
    """Prefix a query with the clean lines and the tables derived from them as CTEs."""
    return "WITH " + CLEAN_LINES_CTE.strip() + body


CLEAN_LINES_SQL = with_clean("\nSELECT * FROM clean")

TIME_ANCHORS_SQL = with_clean("\nSELECT last_sale, snapshot, split FROM anchors")

HISTORY_FUTURE_SPLIT_SQL = with_clean("""
SELECT row_order, CASE WHEN InvoiceDate < (SELECT split FROM anchors) THEN 'history' ELSE 'future' END AS period
FROM clean""")

CLEANING_FUNNEL_SQL = """
WITH g AS (
  SELECT InvoiceNo, CustomerID, Quantity, UnitPrice, count(*) AS copies
  FROM invoice_lines
  GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
), c AS (
  SELECT sum(copies) AS s1, count(*) AS s2,
         count(*) FILTER (WHERE CustomerID IS NOT NULL) AS s3,
         count(*) FILTER (WHERE CustomerID IS NOT NULL AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)) AS s4,
         count(*) FILTER (WHERE CustomerID IS NOT NULL AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
                          AND Quantity > 0 AND UnitPrice > 0) AS s5
  FROM g
)
SELECT 1 AS stage_no, 'raw' AS stage, CAST(s1 AS BIGINT) AS rows, CAST(0 AS BIGINT) AS removed FROM c
UNION ALL SELECT 2, 'deduplicated', s2, s1 - s2 FROM c
UNION ALL SELECT 3, 'has_customer', s3, s2 - s3 FROM c
UNION ALL SELECT 4, 'not_cancelled', s4, s3 - s4 FROM c
UNION ALL SELECT 5, 'clean', s5, s4 - s5 FROM c
"""

DUPLICATE_COUNT_SQL = """
WITH g AS (
  SELECT count(*) AS copies FROM invoice_lines
  GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
)
SELECT CAST(coalesce(sum(copies), 0) - count(*) AS BIGINT) AS duplicate_rows, count(*) AS distinct_rows FROM g
"""

MISSING_VALUES_SQL = """
WITH n AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE InvoiceNo IS NULL) AS InvoiceNo,
    count(*) FILTER (WHERE StockCode IS NULL) AS StockCode,
    count(*) FILTER (WHERE Description IS NULL) AS Description,
    count(*) FILTER (WHERE Quantity IS NULL) AS Quantity,
    count(*) FILTER (WHERE InvoiceDate IS NULL) AS InvoiceDate,
    count(*) FILTER (WHERE UnitPrice IS NULL) AS UnitPrice,
    count(*) FILTER (WHERE CustomerID IS NULL) AS CustomerID,
    count(*) FILTER (WHERE Country IS NULL) AS Country
  FROM invoice_lines
), u AS (
  SELECT rows, column_name, missing FROM n
  UNPIVOT (missing FOR column_name IN (InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
                                       UnitPrice, CustomerID, Country))
)
SELECT column_name, CAST(missing AS BIGINT) AS missing,
       round_even(100.0 * missing / nullif(rows, 0), 2)::DOUBLE AS pct
FROM u
"""

TABLE_SHAPE_SQL = """
WITH cols AS (
  SELECT CAST(column_index AS INTEGER) AS position, column_name,
         CASE WHEN data_type = 'BIGINT' THEN 'bigint'
              WHEN data_type = 'VARCHAR' THEN 'string'
              WHEN data_type = 'INTEGER' THEN 'int'
              WHEN data_type = 'DOUBLE' THEN 'double'
              WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
              WHEN data_type = 'DATE' THEN 'date'
              ELSE lower(data_type) END AS data_type
  FROM duckdb_columns() WHERE table_name = 'invoice_lines'
)
SELECT position, column_name, data_type, (SELECT count(*) FROM invoice_lines) AS rows,
       CAST((SELECT count(*) FROM cols) AS INTEGER) AS columns
FROM cols
"""

_DESCRIBE_BODY = """
SELECT '{name}' AS column_name, count({expr}) AS count, avg({expr}) AS mean, stddev_samp({expr}) AS std,
       min({expr}) AS min, quantile_cont({expr}, 0.25) AS p25, quantile_cont({expr}, 0.5) AS p50,
       quantile_cont({expr}, 0.75) AS p75, max({expr}) AS max
FROM {table}"""


def _describe_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL".join(
        _DESCRIBE_BODY.format(name=c, expr=f"CAST({c} AS DOUBLE)", table=table) for c in columns)


DESCRIBE_LINE_NUMBERS_SQL = with_clean(_describe_sql("clean", ["Quantity", "UnitPrice", "TotalPrice"]))

DESCRIBE_RFM_SQL = with_clean(_describe_sql("rfm", ["Recency", "Frequency", "Monetary"]))

DATASET_PROFILE_SQL = with_clean("""
SELECT count(DISTINCT CustomerID) AS customers, count(DISTINCT StockCode) AS products,
       count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT Country) AS countries,
       CAST(sum(TotalPrice) AS DECIMAL(38,3)) AS revenue,
       min(InvoiceDate) AS first_sale, max(InvoiceDate) AS last_sale,
       count(*) FILTER (WHERE InvoiceDate < (SELECT split FROM anchors)) AS history_rows,
       count(*) FILTER (WHERE InvoiceDate >= (SELECT split FROM anchors)) AS future_rows,
       count(DISTINCT CustomerID) AS rfm_rows,
       count(DISTINCT CustomerID) FILTER (WHERE InvoiceDate < (SELECT split FROM anchors)) AS clv_rows
FROM clean""")


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean lines of the ``invoice_lines`` table in ``tables_dir``."""
    return C.clean_lines(invoice_lines(spark, tables_dir))


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoice lines to clean sale lines with an exact line total."""
    return clean(spark, tables_dir)


def time_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last sale, RFM snapshot (+1 day) and history/future split (-3 months)."""
    return C.time_anchors(clean(spark, tables_dir))


def history_future_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean line labelled history or future around the split time."""
    return C.history_future_split(clean(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and column types of the raw lines."""
    return P.table_shape(invoice_lines(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per source column of the raw lines, before de-duplication."""
    return P.missing_values(invoice_lines(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that exactly repeat an earlier line."""
    return P.duplicate_count(invoice_lines(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept and removed at each cleaning step."""
    return P.cleaning_funnel(invoice_lines(spark, tables_dir))


def describe_line_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of quantity, unit price and line total over clean lines."""
    return P.describe_numeric(clean(spark, tables_dir), ["Quantity", "UnitPrice", "TotalPrice"])


def describe_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of recency, frequency and monetary value over customers."""
    return P.describe_numeric(rfm_op(clean(spark, tables_dir)), ["Recency", "Frequency", "Monetary"])


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the clean data."""
    return P.dataset_profile(clean(spark, tables_dir))
