"""Jobs that train models: k-means segments, the elbow sweep and the spend regressor.

Trained artifacts are saved below the shared work folder, in a folder named after
the input's path, with a fingerprint of the input beside them. Serving jobs
(predictions, profiles, lookups) load the model while the fingerprint still
matches and train again once the input has changed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cluster_quality as Q
from tillroll.operators import clv as V
from tillroll.operators import segments as G
from tillroll.operators.features import clv_dataset, customer_rfm
from tillroll.plans.cleaning import clean
from tillroll.session import ensure_checkpoint_dir, work_path
from tillroll.sources import artifacts as A
from tillroll.sources.tables import table_path


def artifact_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where models trained on this input are saved."""
    return work_path(spark, "models", A.input_key(spark, table_path(tables_dir, "invoice_lines")))


def warehouse_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where warehouse tables built from this input are written."""
    return work_path(spark, "warehouse", A.input_key(spark, table_path(tables_dir, "invoice_lines")))


# ------------------------------------------------------------------ segments

def train_segments(rfm: DataFrame, k: int = 4, seed: int = 42, restarts: int = 10):
    """Fit k-means on standardised RFM and return (clusters, scaler, centres).

    ``clusters`` is (CustomerID, z..., Cluster) with stable segment ids;
    ``centres`` are the z-space means of the final clusters.
    """
    stats = G.scaler_stats(rfm)
    scaled = G.apply_scaler(rfm, stats, keep=["CustomerID"]).persist()
    model, _ = G.fit_kmeans(scaled, k=k, seed=seed, restarts=restarts)
    raw = G.settle_clusters(scaled, [[float(x) for x in c] for c in model.clusterCenters()])
    mapping = G.renumber_clusters(rfm, raw)
    # The id mapping has one row per cluster (k rows), so broadcasting it is bounded.
    clusters = raw.join(F.broadcast(mapping), "raw_cluster").drop("raw_cluster").persist()
    centres = clusters.groupBy("Cluster").agg(*[F.avg(z).alias(z) for z in G.Z])
    scaled.unpersist()
    return clusters, stats, centres


def fit_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train four k-means segments (10 restarts) and store each customer's cluster.

    Writes Customer_Cluster, saves the scaler and centres, and writes a quality
    report (silhouette, Calinski-Harabasz, Davies-Bouldin, sizes, means).
    """
    ensure_checkpoint_dir(spark)
    rfm = customer_rfm(clean(spark, tables_dir)).persist()
    clusters, stats, centres = train_segments(rfm)
    out = rfm.join(clusters.select("CustomerID", "Cluster"), "CustomerID").select(
        "CustomerID", "Recency", "Frequency", "Monetary", F.col("Cluster").cast("int"))
    folder = artifact_folder(spark, tables_dir)
    A.save_table(stats, folder, "scaler")
    A.save_table(centres, folder, "centres")
    out.write.mode("overwrite").parquet(f"{warehouse_folder(spark, tables_dir)}/Customer_Cluster")
    segment_report(rfm, clusters).write.mode("overwrite").json(f"{folder}/segment_report")
    return spark.read.parquet(f"{warehouse_folder(spark, tables_dir)}/Customer_Cluster")


def segment_report(rfm: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row: quality scores, cluster sizes and mean unscaled R, F, M per cluster."""
    profiles = G.segment_profiles(rfm, clusters).join(G.segment_sizes(clusters), "Cluster")
    per_cluster = profiles.agg(F.sort_array(F.collect_list(F.struct(
        "Cluster", "customers", "Recency", "Frequency", "Monetary"))).alias("clusters"))
    scores = rfm.sparkSession.range(1).select(
        F.lit(Q.squared_silhouette(clusters)).cast("double").alias("squared_silhouette"), Q.calinski_harabasz(clusters).scalar().alias("calinski_harabasz"),
        Q.davies_bouldin(clusters).scalar().alias("davies_bouldin"))
    return scores.select("*", per_cluster.scalar().alias("clusters"))


def trained_segment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the trained four-segment k-means: silhouette, Calinski-Harabasz, Davies-Bouldin.

    These are the scores a run reports for its own fitted model (the score
    jobs over saved centres measure a stored model instead). One row, with the
    number of customers and of clusters used.
    """
    rfm = customer_rfm(clean(spark, tables_dir)).persist()
    clusters, _, _ = train_segments(rfm)
    return spark.range(1).select(
        F.lit(Q.squared_silhouette(clusters)).cast("double").alias("squared_silhouette"), Q.calinski_harabasz(clusters).scalar().alias("calinski_harabasz"),
        Q.davies_bouldin(clusters).scalar().alias("davies_bouldin"),
        clusters.select(F.count(F.lit(1))).scalar().alias("customers"),
        clusters.select(F.count_distinct("Cluster")).scalar().cast("int").alias("clusters"))


def k_sweep(spark: SparkSession, tables_dir: str, ks: range = range(2, 11), restarts: int = 10,
            seed: int = 42, parallelism: int = 8) -> DataFrame:
    """Elbow table (k, inertia, squared_silhouette) for k = 2..10 on standardised RFM.

    The fits of all k and restarts share their passes over one cached table, and the
    lowest-cost fit per k is kept. The silhouette uses squared distances, which needs no pairs of customers.
    """
    scaled = G.standardize(customer_rfm(clean(spark, tables_dir))).persist()
    tasks = [(k, seed + i) for k in ks for i in range(restarts)]
    best = {}
    for (k, _), fit in zip(tasks, G.fit_together(scaled, *zip(*tasks), parallelism=parallelism)):
        best[k] = min(best.get(k, fit), fit, key=lambda f: f[0])

    def score(k):
        return k, best[k][0], Q.squared_silhouette(G.nearest_cluster(scaled, best[k][1]))

    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = list(pool.map(score, sorted(best)))
    scaled.unpersist()
    return spark.createDataFrame(rows, "k int, inertia double, squared_silhouette double")


# ---------------------------------------------------------------- spend model

def _lines_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    return A.input_fingerprint(spark, table_path(tables_dir, "invoice_lines"))


def clv_inputs(spark: SparkSession, tables_dir: str):
    clv = clv_dataset(clean(spark, tables_dir)).persist()
    split = V.holdout_split(clv).persist()
    return clv, split


def train_clv(spark: SparkSession, tables_dir: str):
    """Train the regressor on the training customers and save it; returns (model, clv, split)."""
    ensure_checkpoint_dir(spark)
    clv, split = clv_inputs(spark, tables_dir)
    model = V.fit_clv(V.train_rows(clv, split))
    folder = artifact_folder(spark, tables_dir)
    A.save_model(model, folder)
    A.mark_trained_on(spark, folder, "regressor", _lines_fingerprint(spark, tables_dir))
    return model, clv, split


def trained_clv(spark: SparkSession, tables_dir: str):
    """The saved regressor for this input, trained first if there is none or the input has changed."""
    folder = artifact_folder(spark, tables_dir)
    if A.trained_on(spark, folder, "regressor") == _lines_fingerprint(spark, tables_dir):
        return A.load_model(folder)
    return train_clv(spark, tables_dir)[0]


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the CLV customers (exactly ceil(0.2 n) test rows)."""
    return V.holdout_split(clv_dataset(clean(spark, tables_dir)))


def fit_clv_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the spend regressor, save it, report holdout metrics and importances; return test rows."""
    model, clv, split = train_clv(spark, tables_dir)
    scored = V.predict_clv(V.test_rows(clv, split), model, "predicted")
    rows = scored.select("CustomerID", F.col("FutureSpend").cast("double").alias("actual"), "predicted",
                         (F.col("predicted") - F.col("FutureSpend").cast("double")).alias("error"))
    folder = artifact_folder(spark, tables_dir)
    rows = rows.persist()
    V.regression_metrics(rows).write.mode("overwrite").json(f"{folder}/regression_report")
    V.feature_importance(spark, model).write.mode("overwrite").json(f"{folder}/importance_report")
    return rows


def predict_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted future spend of every customer from full-history RFM."""
    model = trained_clv(spark, tables_dir)
    rfm = customer_rfm(clean(spark, tables_dir))
    return V.predict_clv(rfm, model).select("CustomerID", "predicted_spend")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative importance of R, F, M in the spend regressor."""
    return V.feature_importance(spark, trained_clv(spark, tables_dir))
