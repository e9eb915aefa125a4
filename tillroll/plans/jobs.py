"""End-to-end jobs: warehouse load, rule mining, customer profiles, batch lookups and the full run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.order import in_fixed_order
from tillroll.functions.ranking import with_global_position
from tillroll.operators import baskets as B
from tillroll.operators import cluster_quality as Q
from tillroll.operators import clv as V
from tillroll.operators import profiling as P
from tillroll.operators import recommend as RC
from tillroll.operators import reports as R
from tillroll.operators import segments as G
from tillroll.operators import star as S
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.features import clv_dataset, customer_rfm
from tillroll.plans.baskets import MARKET, MIN_LIFT, MIN_SUPPORT
from tillroll.plans.cleaning import with_clean
from tillroll.plans.models import artifact_folder, train_segments, trained_clv, warehouse_folder
from tillroll.schemas import SOURCE_COLUMNS
from tillroll.session import ensure_checkpoint_dir, work_path
from tillroll.sources import artifacts as A
from tillroll.sources import warehouse as W
from tillroll.sources.csv_ranges import csv_records
from tillroll.sources.csv_source import parse_csv_files, parse_records
from tillroll.sources.tables import invoice_csv, invoice_lines, profile_requests, saved_rules, segment_model, table_path


WAREHOUSE_LOAD_SQL = with_clean("""
SELECT 'Dim_Customer' AS table_name, count(*) AS rows FROM dim_customer
UNION ALL SELECT 'Dim_Product', count(*) FROM dim_product
UNION ALL SELECT 'Dim_Time', count(*) FROM dim_time
UNION ALL SELECT 'Fact_Sales', count(*) FROM fact
UNION ALL SELECT 'Customer_RFM', count(*) FROM rfm""")

END_TO_END_RUN_SQL = with_clean(""",
g AS (
  SELECT InvoiceNo, CustomerID, Quantity, UnitPrice, count(*) AS copies FROM invoice_lines
  GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country),
f AS (
  SELECT CAST(sum(copies) AS BIGINT) AS s1, count(*) AS s2,
         count(*) FILTER (WHERE CustomerID IS NOT NULL) AS s3,
         count(*) FILTER (WHERE CustomerID IS NOT NULL AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)) AS s4,
         count(*) FILTER (WHERE CustomerID IS NOT NULL AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
                          AND Quantity > 0 AND UnitPrice > 0) AS s5
  FROM g),
m AS (
  SELECT round_even(100.0 * count(*) FILTER (WHERE CustomerID IS NULL) / count(*), 2)::DOUBLE AS mc,
         round_even(100.0 * count(*) FILTER (WHERE Description IS NULL) / count(*), 2)::DOUBLE AS md
  FROM invoice_lines),
p AS (
  SELECT count(DISTINCT CustomerID) AS customers, count(DISTINCT StockCode) AS products,
         count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT Country) AS countries,
         CAST(sum(TotalPrice) AS DECIMAL(38,3)) AS revenue, CAST(min(InvoiceDate) AS DATE) AS date_min,
         CAST(max(InvoiceDate) AS DATE) AS date_max,
         count(*) FILTER (WHERE InvoiceDate < (SELECT split FROM anchors)) AS history_rows,
         count(*) FILTER (WHERE InvoiceDate >= (SELECT split FROM anchors)) AS future_rows,
         count(DISTINCT CustomerID) AS rfm_rows,
         count(DISTINCT CustomerID) FILTER (WHERE InvoiceDate < (SELECT split FROM anchors)) AS clv_rows
  FROM clean)
SELECT s1 AS raw_rows, s2 AS after_dedup, s1 - s2 AS duplicates_removed, s3 AS rows_after_customer_filter,
       s4 AS rows_after_cancellation_filter, s5 AS clean_rows, customers AS unique_customers,
       products AS unique_products, invoices AS unique_invoices, countries AS unique_countries,
       revenue AS total_revenue, date_min, date_max, history_rows AS training_rows, future_rows AS testing_rows,
       rfm_rows, clv_rows, mc AS missing_customerid_pct, md AS missing_description_pct
FROM f, m, p""")


def load_warehouse(tx: DataFrame, target: str) -> list[str]:
    """Write the five warehouse tables (each write replaces the table)."""
    tables = {"Dim_Customer": S.dim_customer(tx), "Dim_Product": S.dim_product(tx),
              "Dim_Time": S.dim_time(tx), "Fact_Sales": S.fact_sales(tx), "Customer_RFM": customer_rfm(tx)}
    for name, df in tables.items():
        W.write_table(df, target, name)
    return list(tables)


def table_sizes(spark: SparkSession, target: str, names: list[str]) -> DataFrame:
    """(table_name, rows) counted from storage."""
    parts = [W.read_table(spark, target, n).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n in names]
    return reduce(DataFrame.unionByName, parts)


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw lines, write the star schema and Customer_RFM, and report row counts read back."""
    tx = clean_lines(invoice_lines(spark, tables_dir)).persist()
    target = warehouse_folder(spark, tables_dir)
    names = load_warehouse(tx, target)
    tx.unpersist()
    return table_sizes(spark, target, names)


def mine_rules(tx: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Mine United Kingdom baskets, save item sets and rules, and return both as stored."""
    spark = tx.sparkSession
    baskets = B.baskets(tx, MARKET).persist()
    itemsets = B.frequent_itemsets(baskets, MIN_SUPPORT).persist()
    rules = B.association_rules(itemsets, baskets.count(), MIN_LIFT)
    A.save_table(itemsets, folder, "itemsets")
    A.save_table(in_fixed_order(rules.persist(), "antecedents", "consequents"), folder, "rules")
    rules.unpersist()
    baskets.unpersist()
    itemsets.unpersist()
    return A.load_table(spark, folder, "itemsets"), A.load_table(spark, folder, "rules")


def mine_cross_sell_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine and save cross-sell rules; return the rule summary."""
    itemsets, rules = mine_rules(clean_lines(invoice_lines(spark, tables_dir), by=["InvoiceNo"]), artifact_folder(spark, tables_dir))
    return B.rule_summary(itemsets, rules)


def build_profiles(tx: DataFrame, centres: DataFrame, rules: DataFrame, regressor) -> DataFrame:
    """Segment, RFM, item count, saved-rule suggestions and predicted spend for every customer.

    Every input is keyed by CustomerID and already hash-partitioned by it, so
    the joins line up without re-shuffling the customer table.
    """
    rfm = customer_rfm(tx).persist()
    assigned = G.assign_segments(G.standardize(rfm), centres)
    items = R.customer_items(S.fact_sales(tx), S.dim_product(tx))
    counts = items.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("item_count"))
    recs = RC.recommend(items, rules, RC.saved_walk_order(), 5)
    rec_lists = recs.groupBy("CustomerID").agg(F.sort_array(F.collect_list(F.struct("rank", "item"))).alias("_r"))
    predicted = V.predict_clv(rfm, regressor).select("CustomerID", "predicted_spend")
    return (rfm.join(assigned, "CustomerID", "left").join(counts, "CustomerID", "left")
            .join(rec_lists, "CustomerID", "left").join(predicted, "CustomerID", "left")
            .select("CustomerID", "Cluster", "Segment", "Recency", "Frequency", "Monetary",
                    F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
                    F.coalesce(F.transform("_r", lambda x: x["item"]),
                               F.array().cast("array<string>")).alias("recommendations"),
                    "predicted_spend"))


PROFILE = "Customer_Profile"


def _profile_inputs(spark: SparkSession, tables_dir: str) -> str:
    return A.input_fingerprint(spark, *(table_path(tables_dir, t) for t in ("invoice_lines", "segment_model", "saved_rules")))


def write_profiles(profiles: DataFrame, folder: str) -> None:
    """Replace the stored profiles, each file holding its own range of customers in order.

    A search for single customers then skips most files by their smallest and largest id, and by a Bloom filter where the id is between them.
    """
    # Ranges are found from a sample, which would work out all profiles once more.
    kept = profiles.persist()
    (kept.repartitionByRange("CustomerID").sortWithinPartitions("CustomerID").write.mode("overwrite")
     .option("parquet.bloom.filter.enabled#CustomerID", "true").parquet(f"{folder}/{PROFILE}"))
    kept.unpersist()


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the customer profile table (saved segment centres and rules)."""
    inputs, folder = _profile_inputs(spark, tables_dir), warehouse_folder(spark, tables_dir)
    tx = clean_lines(invoice_lines(spark, tables_dir))
    write_profiles(build_profiles(tx, segment_model(spark, tables_dir), saved_rules(spark, tables_dir), trained_clv(spark, tables_dir)), folder)
    A.mark_trained_on(spark, folder, PROFILE, inputs)
    return A.load_table(spark, folder, PROFILE)


def stored_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored profiles, built first if there are none or their inputs have changed."""
    folder = warehouse_folder(spark, tables_dir)
    if A.trained_on(spark, folder, PROFILE) == _profile_inputs(spark, tables_dir):
        return A.load_table(spark, folder, PROFILE)
    return customer_profiles(spark, tables_dir)


def lookup_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Answer each request from the profile table; unknown or null ids are not found.

    A popular id repeated across many requests is a skewed key on the request
    side; adaptive execution splits that partition, and the profile side has
    one row per id.
    """
    prof = profiles.select(F.col("CustomerID").alias("customer_id"), F.lit(True).alias("_hit"), "Segment",
                           "Frequency", "Monetary", "item_count", "recommendations")
    return requests.select("request_id", "customer_id").join(prof, "customer_id", "left").select(
        "request_id", "customer_id", F.coalesce("_hit", F.lit(False)).alias("found"), "Segment", "Frequency",
        "Monetary", "item_count", "recommendations")


def profile_lookup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dashboard lookups answered in one batch from the stored profiles."""
    return lookup_profiles(profile_requests(spark, tables_dir), stored_profiles(spark, tables_dir))


# ------------------------------------------------------------------ full run

def _funnel_struct(raw: DataFrame):
    funnel = P.cleaning_funnel(raw)
    return funnel.agg(*[F.max(F.when(F.col("stage") == s, F.col("rows"))).alias(s)
                        for s in ["raw", "deduplicated", "has_customer", "not_cancelled", "clean"]]
                      ).select(F.struct("*").alias("f")).scalar()


def _missing_struct(raw: DataFrame):
    missing = P.missing_values(raw, ["CustomerID", "Description"])
    return missing.agg(*[F.max(F.when(F.col("column_name") == c, F.col("pct"))).alias(c)
                         for c in ["CustomerID", "Description"]]).select(F.struct("*").alias("m")).scalar()


def run_summary_row(raw: DataFrame, tx: DataFrame) -> DataFrame:
    """The data part of the run summary as one row."""
    f = _funnel_struct(raw)
    m = _missing_struct(raw)
    prof = P.dataset_profile(tx)
    return prof.select(
        f["raw"].alias("raw_rows"), f["deduplicated"].alias("after_dedup"),
        (f["raw"] - f["deduplicated"]).alias("duplicates_removed"),
        f["has_customer"].alias("rows_after_customer_filter"),
        f["not_cancelled"].alias("rows_after_cancellation_filter"), f["clean"].alias("clean_rows"),
        F.col("customers").alias("unique_customers"), F.col("products").alias("unique_products"),
        F.col("invoices").alias("unique_invoices"), F.col("countries").alias("unique_countries"),
        F.col("revenue").alias("total_revenue"), F.to_date("first_sale").alias("date_min"),
        F.to_date("last_sale").alias("date_max"), F.col("history_rows").alias("training_rows"),
        F.col("future_rows").alias("testing_rows"), "rfm_rows", "clv_rows",
        m["CustomerID"].alias("missing_customerid_pct"), m["Description"].alias("missing_description_pct"))


def run_pipeline(spark: SparkSession, raw: DataFrame, warehouse: str, models: str, report: str,
                 all_pairs: bool = True) -> DataFrame:
    """Clean, load, train segments / spend model / rules, save artifacts and write the run summary.

    Returns the summary as written. Every table and artifact
    is replaced, so a rerun on the same input leaves the same state. The silhouette compares all pairs of customers,
    or with ``all_pairs`` off a fixed sample with all, whose cost grows with the customers alone.
    """
    ensure_checkpoint_dir(spark)
    tx = clean_lines(raw).persist()
    load_warehouse(tx, warehouse)
    rfm = in_fixed_order(W.read_table(spark, warehouse, "Customer_RFM"), "CustomerID").persist()

    clusters, stats, centres = train_segments(rfm)
    W.write_table(rfm.join(clusters.select("CustomerID", "Cluster"), "CustomerID"), warehouse, "Customer_Cluster")
    A.save_table(stats, models, "scaler")
    A.save_table(centres, models, "centres")

    clv = clv_dataset(tx).persist()
    split = V.holdout_split(clv).persist()
    regressor = V.fit_clv(V.train_rows(clv, split))
    A.save_model(regressor, models)
    scored = V.predict_clv(in_fixed_order(V.test_rows(clv, split), "CustomerID"), regressor, "predicted").withColumn(
        "actual", F.col("FutureSpend").cast("double")).persist()

    itemsets, rules = mine_rules(tx, models)

    whole = model_summary(run_summary_row(raw, tx), P.cleaning_funnel(raw), rfm, clusters, centres, regressor, scored,
                          itemsets, rules, B.market_item_sets(tx), Q.silhouette if all_pairs else Q.approx_silhouette)
    whole.coalesce(1).write.mode("overwrite").json(f"{report}/summary")
    for df in (tx, rfm, clv, split, scored, clusters):
        df.unpersist()
    # Read back with the declared schema so decimals are parsed exactly.
    return spark.read.schema(whole.schema).json(f"{report}/summary")


def _by_key(df: DataFrame, key: str, value: Column) -> Column:
    """The few rows of ``df`` as one map value."""
    return df.agg(F.map_from_entries(F.collect_list(F.struct(F.col(key).cast("string"), value)))).scalar()


def _rows(df: DataFrame, order: str, columns: list[str]) -> Column:
    """The few rows of ``df`` as one array of structs in ``order``."""
    ordered = F.sort_array(F.collect_list(F.struct(order, F.struct(*columns).alias("row"))))
    return df.agg(F.transform(ordered, lambda r: r["row"])).scalar()


def model_summary(data: DataFrame, funnel: DataFrame, rfm: DataFrame, clusters: DataFrame, centres: DataFrame, regressor,
                  scored: DataFrame, itemsets: DataFrame, rules: DataFrame, item_sets: DataFrame, silhouette=Q.silhouette) -> DataFrame:
    """The one row of ``data`` followed by what the run found out about its models and rules."""
    spark = data.sparkSession
    removed = {r["stage"]: r["removed"] for r in funnel.collect()}
    scores = silhouette(clusters).select("silhouette", Q.calinski_harabasz(clusters).scalar().alias("calinski_harabasz"),
                                           Q.davies_bouldin(clusters).scalar().alias("davies_bouldin")).first()
    errors, found = V.regression_metrics(scored).first().asDict(), B.rule_summary(itemsets, rules).first()
    profiles = G.segment_profiles(rfm, clusters).persist()
    examples = V.holdout_examples(scored)
    example = RC.recommendation_example(item_sets, B.most_confident_rules(rules))
    number = lambda x: F.lit(x).cast("double")
    return data.select(
        *data.columns[:6],
        *(F.lit(removed[stage]).cast("bigint").alias(name) for stage, name in (
            ("has_customer", "removed_missing_customerid"), ("not_cancelled", "removed_cancelled_invoices"),
            ("clean", "removed_invalid_quantity_or_price"))),
        *data.columns[6:17], F.lit(len(SOURCE_COLUMNS)).cast("int").alias("num_attributes"), *data.columns[17:],
        *(number(scores[c]).alias(c) for c in scores.__fields__),
        *(number(errors[c]).alias(name) for c, name in (("rmse", "rmse"), ("mae", "mae"), ("median_abs_error", "medae"), ("r2", "r2"),
                                                       ("explained_variance", "explained_variance"), ("smape", "smape"))),
        F.lit(found["rules"]).cast("bigint").alias("rule_count"), F.lit(found["itemsets"]).cast("bigint").alias("frequent_itemset_count"),
        *(number(found[c]).alias(name) for c, name in (("avg_support", "avg_rule_support"), ("avg_confidence", "avg_rule_confidence"),
                                                       ("avg_lift", "avg_rule_lift"), ("max_lift", "max_rule_lift"))),
        _by_key(G.segment_sizes(clusters), "Cluster", F.col("customers")).alias("cluster_counts"),
        _by_key(V.feature_importance(spark, regressor), "feature", F.col("importance")).alias("feature_importance"),
        F.create_map(*(x for c in G.RFM for x in (F.lit(c), _by_key(profiles, "Cluster", F.col(c))))).alias("cluster_profiles"),
        _rows(G.probe_profiles(rfm, centres), "profile", ["profile", *G.RFM, "predicted_cluster"]).alias("probe_predictions"),
        _rows(examples, "CustomerID", examples.columns[1:]).alias("holdout_examples"),
        _rows(B.top_rules(rules, 5), "rank", B.RULE_COLUMNS).alias("top_rules_examples"),
        example.select(F.struct(*example.columns)).scalar().alias("customer_recommendation_example"))


def run_summary(spark: SparkSession, tables_dir: str, all_pairs: bool = True) -> DataFrame:
    """Run the whole batch over the invoice lines and return the whole summary, which is also written as JSON."""
    models = artifact_folder(spark, tables_dir)
    return run_pipeline(spark, invoice_lines(spark, tables_dir), warehouse_folder(spark, tables_dir), models, f"{models}/report", all_pairs)


DATA_PART = ["raw_rows", "after_dedup", "duplicates_removed", "rows_after_customer_filter", "rows_after_cancellation_filter",
             "clean_rows", "unique_customers", "unique_products", "unique_invoices", "unique_countries", "total_revenue", "date_min",
             "date_max", "training_rows", "testing_rows", "rfm_rows", "clv_rows", "missing_customerid_pct", "missing_description_pct"]


def end_to_end_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch over the invoice lines in ``tables_dir``; returns the summary's data part."""
    return run_summary(spark, tables_dir, all_pairs=False).select(*DATA_PART)


def _load_records(parsed: DataFrame, folder: str) -> DataFrame:
    """Stores typed records and returns those that are invoice lines; the others go to ``rejected``, with their file, number and reason."""
    spark = parsed.sparkSession
    A.save_table(parsed, folder, "records")
    parsed = A.load_table(spark, folder, "records")
    A.save_table(parsed.where("reason IS NOT NULL").select("file_name", "record_no", "reason"), folder, "rejected")
    A.save_table(with_global_position(parsed.where("reason IS NULL"), [F.col("file_id"), F.col("record_no")], "row_order").select(
        "row_order", *SOURCE_COLUMNS), folder, "lines")
    return A.load_table(spark, folder, "lines")


def load_csv_files(files: DataFrame, folder: str) -> DataFrame:
    """Invoice lines of whole CSV files (file_id, file_name, content), in the order of ``file_id`` and of their place in the file.

    Records that are no invoice lines are set aside below ``folder`` in ``rejected``, with their file, number and reason.
    """
    return _load_records(parse_csv_files(files), folder)


def load_csv_path(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Like ``load_csv_files`` for the CSV files at ``path``, which may be of any size; several tasks read one file."""
    return _load_records(parse_records(csv_records(spark, path, folder)), folder)


def _run_loaded(lines: DataFrame, folder: str) -> DataFrame:
    found = run_pipeline(lines.sparkSession, lines, f"{folder}/warehouse", f"{folder}/models", f"{folder}/report", all_pairs=False)
    rejected = A.load_table(lines.sparkSession, folder, "rejected").count()
    return found.select(F.lit(rejected).cast("bigint").alias("rejected_records"), *DATA_PART)


def run_csv_files(files: DataFrame, folder: str) -> DataFrame:
    """The whole batch from whole CSV files to the run summary, everything written below ``folder``.

    The summary's data part comes after ``files`` and ``rejected_records``.
    """
    found = _run_loaded(load_csv_files(files, folder), folder)
    return found.select(F.lit(files.count()).cast("bigint").alias("files"), "*")


def run_csv_path(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The whole batch from the CSV files at ``path``; returns ``rejected_records`` and the summary's data part."""
    return _run_loaded(load_csv_path(spark, path, folder), folder)


def run_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch over the archived CSV files; returns the summary's data part."""
    return run_csv_files(invoice_csv(spark, tables_dir), work_path(spark, "csv_run", A.input_key(spark, table_path(tables_dir, "invoice_csv"))))
