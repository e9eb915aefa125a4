"""Declared schemas of the inputs and of the warehouse tables."""

from pyspark.sql import types as T

# Source columns of an invoice line, in export order.
SOURCE_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                  "UnitPrice", "CustomerID", "Country"]

# Header line of a CSV export file.
EXPORT_HEADER = ",".join(SOURCE_COLUMNS)

PRICE = T.DecimalType(18, 3)
MONEY = T.DecimalType(38, 3)

INVOICE_LINES = T.StructType([
    T.StructField("row_order", T.LongType()),
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", PRICE),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
])

INVOICE_EXPORTS = T.StructType([
    T.StructField("export_line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("raw", T.BinaryType()),
])

RULES = T.StructType([
    T.StructField("antecedents", T.ArrayType(T.StringType())),
    T.StructField("consequents", T.ArrayType(T.StringType())),
    T.StructField("support", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("lift", T.DoubleType()),
])
