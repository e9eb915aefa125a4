"""Cleaning, anchors, RFM, star schema and reports on the eleven-line edge-case input."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.fixtures import edge_lines, lines, ts
from tillroll.operators import cleaning as C
from tillroll.operators import features as FE
from tillroll.operators import reports as R
from tillroll.operators import star as S
from tillroll.schemas import INVOICE_LINES


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_clean_lines_keep_first_copy_and_exact_totals(spark):
    tx = C.clean_lines(edge_lines(spark))
    got = {r["row_order"]: r["TotalPrice"] for r in tx.collect()}
    assert got == {0: Decimal("5.000"), 2: Decimal("4.000"), 3: Decimal("12.000"), 4: Decimal("4.000"),
                   7: Decimal("0.005"), 10: Decimal("2.500")}
    assert dict(tx.dtypes)["TotalPrice"] == "decimal(38,3)"


def test_null_invoice_and_lower_case_prefix_are_kept(spark):
    extra = [(20, None, "D", "BOWL", 1, ts("2011-05-01 10:00:00"), Decimal("1.00"), 5, "France"),
             (21, "c2000", "D", "BOWL", 1, ts("2011-05-01 11:00:00"), Decimal("1.00"), 5, "France")]
    kept = {r["row_order"] for r in C.clean_lines(edge_lines(spark, extra)).collect()}
    assert {20, 21} <= kept


def test_time_anchors_clamp_month_end_and_keep_time(spark):
    row = C.time_anchors(C.clean_lines(edge_lines(spark))).first()
    assert row["last_sale"] == ts("2011-05-31 12:50:00")
    assert row["snapshot"] == ts("2011-06-01 12:50:00")
    assert row["split"] == ts("2011-02-28 12:50:00")


def test_time_anchors_of_empty_input_are_null(spark):
    row = C.time_anchors(C.clean_lines(lines(spark, []))).first()
    assert row["last_sale"] is None and row["split"] is None


def test_rfm_counts_elapsed_days_not_midnights(spark):
    rfm = {r["CustomerID"]: (r["Recency"], r["Frequency"], r["Monetary"])
           for r in FE.customer_rfm(C.clean_lines(edge_lines(spark))).collect()}
    assert rfm == {0: (1, 1, Decimal("0.005")), 1: (142, 1, Decimal("9.000")),
                   2: (93, 2, Decimal("16.000")), 3: (1, 1, Decimal("2.500"))}


def test_clv_dataset_line_at_split_is_future_and_new_customers_dropped(spark):
    clv = {r["CustomerID"]: (r["Recency"], r["Frequency"], r["Monetary"], r["FutureSpend"])
           for r in FE.clv_dataset(C.clean_lines(edge_lines(spark))).collect()}
    assert clv == {1: (49, 1, Decimal("9.000"), Decimal("0.000")),
                   2: (0, 1, Decimal("12.000"), Decimal("4.000"))}


def test_dimensions(spark):
    tx = C.clean_lines(edge_lines(spark))
    assert S.dim_customer(tx).count() == 5
    prod = {r["StockCode"]: (r["Description"], r["UnitPrice"]) for r in S.dim_product(tx).collect()}
    assert prod == {"A": ("MUG", Decimal("2.500")), "B": ("PLATE ", Decimal("4.000")),
                    "C": (None, Decimal("0.001"))}
    days = {r["Date"]: r["DayOfWeek"] for r in S.dim_time(tx).collect()}
    assert days[dt.date(2011, 1, 10)] == 0 and days[dt.date(2011, 5, 30)] == 0


def test_line_country_and_dimension_country_differ(spark):
    tx = C.clean_lines(edge_lines(spark))
    fact = S.fact_sales(tx)
    line_level = as_map(R.top_countries(tx), "country", "revenue")
    assert line_level == {"France": Decimal("12.000"), "United Kingdom": Decimal("11.505"),
                          "Belgium": Decimal("4.000")}
    fanned = R.star_top_countries(fact, S.dim_customer(tx)).orderBy("rank").collect()
    assert [(r["country"], r["revenue"]) for r in fanned] == [
        ("Belgium", Decimal("16.000")), ("France", Decimal("16.000")), ("United Kingdom", Decimal("11.505"))]


def test_line_description_and_dimension_description_differ(spark):
    tx = C.clean_lines(edge_lines(spark))
    line_level = R.top_products(tx).orderBy("rank").collect()
    assert [(r["product"], r["revenue"]) for r in line_level] == [
        ("MUG RED", Decimal("12.000")), ("PLATE ", Decimal("8.000")), ("MUG", Decimal("7.500"))]
    dim_level = as_map(R.star_top_products(S.fact_sales(tx), S.dim_product(tx)), "product", "revenue")
    assert dim_level == {"MUG": Decimal("19.500"), "PLATE ": Decimal("8.000")}


def test_latin1_text_and_doubled_quotes_are_kept(spark):
    extra = [(30, "2001", "E", 'FRAME 7" X 5" £', 1, ts("2011-05-02 10:00:00"), Decimal("1.00"), 9, "Éire")]
    tx = C.clean_lines(edge_lines(spark, extra))
    row = tx.where(F.col("row_order") == 30).first()
    assert row["Description"] == 'FRAME 7" X 5" £' and row["Country"] == "Éire"


def test_monthly_revenue_equals_star_monthly_revenue(spark):
    tx = C.clean_lines(edge_lines(spark))
    flat = as_map(R.monthly_revenue(tx), "Month", "revenue")
    star = as_map(R.star_monthly_revenue(S.fact_sales(tx), S.dim_time(tx)), "label", "revenue")
    assert flat == star
    assert sum(flat.values()) == tx.agg(F.sum("TotalPrice")).first()[0]


def test_results_do_not_depend_on_partitioning(spark):
    raw = edge_lines(spark)
    a = FE.customer_rfm(C.clean_lines(raw)).collect()
    b = FE.customer_rfm(C.clean_lines(raw.repartition(7))).collect()
    assert sorted(a) == sorted(b)


def test_lines_are_not_aggregated_before_their_shuffle(spark):
    plan = C.clean_lines(spark.createDataFrame([], INVOICE_LINES))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange")
    assert "Aggregate" in above and "Aggregate" not in below
