"""Approximate jobs against their exact counterparts."""

import os

import pytest
from pyspark.sql import functions as F
from tillroll.operators import distributions as D
from tillroll.plans import cleaning, warehouse

COLUMNS = {"customers": "CustomerID", "products": "StockCode", "invoices": "InvoiceNo", "countries": "Country"}


def test_distinct_estimates_within_two_percent(spark, data_root):
    tx = cleaning.clean_lines(spark, os.path.join(data_root, "sf0.1")).persist()
    exact = tx.agg(*[F.count_distinct(c).alias(n) for n, c in COLUMNS.items()]).first()
    # A low exact-count threshold forces the sketch path for the larger columns.
    approx = D.approx_distinct(tx, COLUMNS, exact_below=1000).first()
    for name in COLUMNS:
        if exact[name] < 1000:
            assert approx[name] == exact[name]
        else:
            assert abs(approx[name] - exact[name]) <= 0.02 * exact[name]
    tx.unpersist()


def test_quartile_rank_error_within_one_percent(spark, data_root):
    rfm = warehouse.customer_rfm(spark, os.path.join(data_root, "sf0.1")).persist()
    n = rfm.count()
    got = {r["metric"]: r for r in D.approx_quartiles(rfm, ["Recency", "Frequency", "Monetary"]).collect()}
    for metric in ["Recency", "Frequency", "Monetary"]:
        values = sorted(float(r[0]) for r in rfm.select(metric).collect())
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = got[metric][col]
            assert v in values
            lo, hi = values.index(v), len(values) - 1 - values[::-1].index(v)
            assert min(abs(lo - q * n), abs(hi - q * n), 0 if lo <= q * n <= hi else n) <= 0.01 * n
