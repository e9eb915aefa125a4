"""Jobs: United Kingdom baskets, frequent item sets, cross-sell rules and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets as B
from tillroll.operators import recommend as RC
from tillroll.operators import reports as R
from tillroll.operators import star as S
from tillroll.operators.cleaning import clean_lines
from tillroll.plans.cleaning import clean, with_clean
from tillroll.sources.tables import invoice_lines, saved_rules

MARKET = "United Kingdom"
MIN_SUPPORT = 0.015
MIN_LIFT = 1.5

UK_BASKETS_SQL = with_clean("""
SELECT InvoiceNo, list_sort(list(Description)) AS items FROM (
  SELECT InvoiceNo, Description FROM clean
  WHERE Country = 'United Kingdom' AND InvoiceNo IS NOT NULL AND Description IS NOT NULL
  GROUP BY InvoiceNo, Description HAVING sum(Quantity) >= 1)
GROUP BY InvoiceNo""")

MARKET_ITEM_SETS_SQL = with_clean("""
SELECT CustomerID, list_sort(list(DISTINCT Description)) AS items FROM clean
WHERE Country = 'United Kingdom' AND Description IS NOT NULL GROUP BY CustomerID""")

PURCHASE_PREVIEW_SQL = with_clean("""
SELECT CustomerID, count(*) AS item_count, list_sort(list(item ORDER BY item))[1:8] AS preview,
       CAST(greatest(count(*) - 8, 0) AS BIGINT) AS more
FROM customer_items GROUP BY CustomerID""")

RECOMMEND_FROM_SAVED_RULES_SQL = with_clean(""",
owned_sets AS (SELECT CustomerID, list(item) AS items FROM customer_items GROUP BY CustomerID),
applying AS (
  SELECT o.CustomerID, r.rule_id, r.lift, r.confidence, r.consequents
  FROM owned_sets o JOIN saved_rules r ON list_has_all(o.items, r.antecedents) AND len(r.antecedents) > 0),
offers AS (SELECT CustomerID, rule_id, lift, confidence, unnest(list_distinct(consequents)) AS item FROM applying),
unowned AS (
  SELECT f.* FROM offers f
  WHERE NOT EXISTS (SELECT 1 FROM customer_items o WHERE o.CustomerID = f.CustomerID AND o.item = f.item)),
firsts AS (
  SELECT * FROM unowned
  QUALIFY row_number() OVER (PARTITION BY CustomerID, item ORDER BY lift DESC, confidence DESC, rule_id) = 1)
SELECT CustomerID, CAST(rank AS INTEGER) AS rank, item FROM (
  SELECT CustomerID, item,
         row_number() OVER (PARTITION BY CustomerID ORDER BY lift DESC, confidence DESC, rule_id, item) AS rank
  FROM firsts)
WHERE rank <= 5""")


def _baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    # By invoice, so that baskets need no further shuffle; they leave out lines without one.
    return B.baskets(clean_lines(invoice_lines(spark, tables_dir), by=["InvoiceNo"]), MARKET)


def _mined(spark: SparkSession, tables_dir: str):
    baskets = _baskets(spark, tables_dir).persist()
    itemsets = B.frequent_itemsets(baskets, MIN_SUPPORT).persist()
    rules = B.association_rules(itemsets, baskets.count(), MIN_LIFT)
    return itemsets, rules


def uk_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """United Kingdom invoices as sorted baskets of distinct descriptions."""
    return _baskets(spark, tables_dir)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item sets in at least 1.5% of United Kingdom baskets."""
    return B.frequent_itemsets(_baskets(spark, tables_dir), MIN_SUPPORT)


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-sell rules with lift at least 1.5, multi-item consequents included."""
    return _mined(spark, tables_dir)[1]


def rule_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and average quality of the mined item sets and rules."""
    itemsets, rules = _mined(spark, tables_dir)
    return B.rule_summary(itemsets, rules)


def top_rules_by_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rules with the highest lift."""
    return B.top_rules(_mined(spark, tables_dir)[1], 5)


def most_confident_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most confident rules."""
    return B.most_confident_rules(_mined(spark, tables_dir)[1], 20)


def market_item_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each United Kingdom customer's lifetime set of line descriptions."""
    return B.market_item_sets(clean(spark, tables_dir), MARKET)


def _customer_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = clean(spark, tables_dir)
    return R.customer_items(S.fact_sales(tx), S.dim_product(tx))


def recommend_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five suggestions per customer from the mined rules."""
    rules = _mined(spark, tables_dir)[1]
    return RC.recommend(_customer_items(spark, tables_dir), rules, RC.lift_walk_order(), 5)


def recommend_from_saved_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five suggestions per customer from the saved rule set."""
    return RC.recommend(_customer_items(spark, tables_dir), saved_rules(spark, tables_dir),
                        RC.saved_walk_order(), 5)


def recommendation_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One worked recommendation for the report from the most confident rules."""
    confident = B.most_confident_rules(_mined(spark, tables_dir)[1], 20)
    return RC.recommendation_example(B.market_item_sets(clean(spark, tables_dir), MARKET), confident)


def purchase_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item count and first eight items per customer for the profile card."""
    return RC.purchase_preview(_customer_items(spark, tables_dir))
