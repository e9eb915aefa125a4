"""Customer segmentation on standardised RFM: scaling, nearest-centre assignment,
segment summaries, probe customers and k-means fitting.

Centre tables are tiny (one row per segment). They travel as a scalar
subquery holding an array of structs, so assigning millions of customers is a
projection with no join and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import as_double, money_sum, month_label
from tillroll.functions.quantiles import exact_quantiles_of

RFM = ["Recency", "Frequency", "Monetary"]
Z = ["z_recency", "z_frequency", "z_monetary"]


# ------------------------------------------------------------------- scaling

def scaler_stats(rfm: DataFrame) -> DataFrame:
    """One row with mean and population std of R, F and M (the fitted scaler)."""
    aggs = []
    for c in RFM:
        aggs += [F.avg(as_double(c)).alias(f"mean_{c}"), F.stddev_pop(as_double(c)).alias(f"std_{c}")]
    return rfm.agg(*aggs)


def _z(value: Column, mean: Column, std: Column) -> Column:
    # A constant column (std 0) scales to 0 for everyone.
    return F.when(std == 0, F.lit(0.0)).otherwise((value - mean) / std)


def apply_scaler(df: DataFrame, stats: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add z-scores of R, F, M using a one-row scaler table (as a scalar subquery)."""
    s = stats.select(F.struct(*stats.columns).alias("s")).scalar()
    zs = [_z(as_double(c), s[f"mean_{c}"], s[f"std_{c}"]).alias(z) for c, z in zip(RFM, Z)]
    return df.select(*(keep if keep is not None else df.columns), *zs)


def standardize(rfm: DataFrame) -> DataFrame:
    """z-scores of R, F, M with the population std; one row per customer."""
    return apply_scaler(rfm, scaler_stats(rfm), keep=["CustomerID"])


# ---------------------------------------------------------------- assignment

def centres_array(centres: DataFrame, label_col: str = "Cluster",
                  name_col: str | None = "Segment") -> Column:
    """The centre table as one array<struct> value (scalar subquery)."""
    has_name = name_col is not None and name_col in centres.columns
    name = F.col(name_col) if has_name else F.lit(None).cast("string")
    item = F.struct(F.col(label_col).cast("int").alias("label"), name.alias("name"),
                    *[F.col(z).cast("double").alias(z) for z in Z])
    return centres.agg(F.collect_list(item).alias("c")).scalar()


def nearest(centres: Column, zs: list[Column] | None = None) -> Column:
    """Struct (d2, label, name) of the nearest centre; ties go to the lower label.

    ``centres`` must be a column reference (not a subquery): use :func:`with_centres`.
    """
    zs = zs or [F.col(z) for z in Z]

    def key(c):
        d2 = sum(((zv - c[z]) * (zv - c[z]) for zv, z in zip(zs, Z)), F.lit(0.0))
        return F.struct(d2.alias("d2"), c["label"].alias("label"), c["name"].alias("name"))

    return F.array_min(F.transform(centres, key))


def with_centres(df: DataFrame, centres: DataFrame, name_col: str | None = "Segment") -> DataFrame:
    """Attach the centre array as a ``_centres`` column (one scalar subquery, no join)."""
    return df.withColumn("_centres", centres_array(centres, name_col=name_col))


def segment_name(label: Column, name: Column) -> Column:
    return F.coalesce(name, F.concat(F.lit("Segment "), label.cast("string")))


def assign_segments(scaled: DataFrame, centres: DataFrame) -> DataFrame:
    """Nearest saved centre (Euclidean) and its display name for every customer."""
    best = nearest(F.col("_centres"))
    return with_centres(scaled, centres).select("CustomerID", best.alias("_b")).select(
        "CustomerID", F.col("_b.label").alias("Cluster"),
        segment_name(F.col("_b.label"), F.col("_b.name")).alias("Segment"))


def customer_directory(rfm: DataFrame, clusters: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """RFM of every customer with its stored cluster and segment name.

    ``clusters`` is a (CustomerID, Cluster) table such as Customer_Cluster;
    ``names`` an optional (Cluster, Segment) table. A customer without a stored
    cluster (or with an empty cluster table) gets the segment name 'Unknown'.
    """
    joined = rfm.join(clusters.select("CustomerID", F.col("Cluster").cast("int")), "CustomerID", "left")
    if names is not None:
        joined = joined.join(names.select(F.col("Cluster").cast("int"), "Segment"), "Cluster", "left")
    else:
        joined = joined.withColumn("Segment", F.lit(None).cast("string"))
    segment = (F.when(F.col("Cluster").isNull(), F.lit("Unknown"))
               .otherwise(segment_name(F.col("Cluster"), F.col("Segment"))))
    return joined.select("CustomerID", "Recency", "Frequency", "Monetary", "Cluster", segment.alias("Segment"))


# ------------------------------------------------------------------ summaries

def segment_sizes(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("Cluster").agg(F.count(F.lit(1)).alias("customers"))


def segment_profiles(rfm: DataFrame, assigned: DataFrame) -> DataFrame:
    """Mean unscaled R, F, M per cluster (double)."""
    joined = rfm.join(assigned.select("CustomerID", "Cluster"), "CustomerID")
    return joined.groupBy("Cluster").agg(*[F.avg(as_double(c)).alias(c) for c in RFM])


def customer_vs_segment(rfm: DataFrame, assigned: DataFrame, profiles: DataFrame) -> DataFrame:
    """Six rows per customer: own R, F, M and the segment averages of its cluster.

    The profile table has one row per cluster and travels as one array value, so customers
    aren't shuffled by cluster; a missing profile falls back to the customer's own values.
    """
    prof = profiles.agg(F.collect_list(F.struct("Cluster", *[F.col(c).alias(f"avg_{c}") for c in RFM]))).scalar()
    own_segment = F.get(F.filter("_all", lambda p: p["Cluster"] == F.col("Cluster")), F.lit(0))
    joined = (rfm.join(assigned.select("CustomerID", "Cluster"), "CustomerID").withColumn("_all", prof)
              .withColumn("_own", own_segment).select("CustomerID", *RFM, *(f"_own.avg_{c}" for c in RFM)))
    rows = []
    for c in RFM:
        own = as_double(c)
        rows.append(F.struct(F.lit(c).alias("Metric"), F.lit("Customer").alias("Target"), own.alias("Value")))
        rows.append(F.struct(F.lit(c).alias("Metric"), F.lit("Segment Avg").alias("Target"),
                             F.coalesce(F.col(f"avg_{c}"), own).alias("Value")))
    return joined.select("CustomerID", F.inline(F.array(*rows)))


def customer_position(rfm: DataFrame, assigned: DataFrame, customer_id: int | None) -> DataFrame:
    """All customers' (Frequency, Monetary, Cluster) with one customer flagged 'Current'."""
    joined = rfm.join(assigned.select("CustomerID", "Cluster"), "CustomerID")
    chosen = (F.col("CustomerID") == F.lit(customer_id)) if customer_id is not None else F.lit(False)
    role = F.when(F.coalesce(chosen, F.lit(False)), F.lit("Current")).otherwise(F.lit("Others"))
    return joined.select("CustomerID", "Frequency", "Monetary", "Cluster", role.alias("role"))


def segment_monthly_revenue(tx: DataFrame, assigned: DataFrame) -> DataFrame:
    """Revenue per (month, segment); lines are pre-aggregated per customer and month first."""
    per_customer = tx.groupBy("CustomerID", month_label("InvoiceDate").alias("Month")).agg(
        money_sum("TotalPrice").alias("revenue"))
    joined = per_customer.join(assigned.select("CustomerID", "Segment"), "CustomerID")
    return joined.groupBy("Month", "Segment").agg(money_sum("revenue").alias("revenue"))


PROBES = [  # profile name and the (Recency, Frequency, Monetary) quantile levels
    ("at_risk", (0.9, 0.1, 0.1)),
    ("loyal", (0.5, 0.9, 0.5)),
    ("champion", (0.1, 0.9, 0.9)),
]


def probe_profiles(rfm: DataFrame, centres: DataFrame) -> DataFrame:
    """Score synthetic customers built from RFM quantiles against the centres.

    Quantiles are exact (distributed sort); each probe is scaled with the mean
    and population std of all customers and gets the nearest centre.
    """
    levels = [0.1, 0.5, 0.9]
    q = {c: dict(zip(levels, v)) for c, v in exact_quantiles_of(rfm, RFM, levels).items()}
    rows = [(name, *[q[c][lv] for c, lv in zip(RFM, qs)]) for name, qs in PROBES]
    probes = rfm.sparkSession.createDataFrame(rows, "profile string, Recency double, Frequency double, "
                                                    "Monetary double")
    scored = with_centres(apply_scaler(probes, scaler_stats(rfm), keep=["profile", *RFM]), centres)
    return scored.select("profile", *RFM, nearest(F.col("_centres"))["label"].alias("predicted_cluster"))


# -------------------------------------------------------------------- k-means

# Convergence: stop when no centre moves more than this (z-space units).
CENTRE_TOLERANCE = 1e-4
# Points that one task takes in a pass of :func:`fit_together`.
PASS_ROWS = 20_000


def fit_once(vectors: DataFrame, k: int, seed: int, max_iter: int):
    """One MLlib k-means fit; returns (training cost, model)."""
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=CENTRE_TOLERANCE, featuresCol="features",
                   predictionCol="raw_cluster").fit(vectors)
    return model.summary.trainingCost, model


def fit_kmeans(scaled: DataFrame, k: int = 4, seed: int = 42, restarts: int = 10,
               max_iter: int = 300, parallelism: int = 8):
    """Best of ``restarts`` MLlib k-means fits (lowest within-cluster sum of squares).

    Restarts use seeds ``seed, seed + 1, ...`` and run as concurrent Spark jobs
    over one cached vector table. Returns ``(model, cost)``.
    """
    vectors = VectorAssembler(inputCols=Z, outputCol="features").transform(scaled).persist()
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, restarts))) as pool:
            fits = list(pool.map(lambda s: fit_once(vectors, k, s, max_iter),
                                 [seed + i for i in range(restarts)]))
    finally:
        vectors.unpersist()
    cost, model = min(fits, key=lambda f: f[0])
    return model, cost


def _nearest_sums(fits: dict[int, np.ndarray]):
    """The function for a part of the points: count, coordinate sums and squared distances by fit and nearest centre."""
    columns, zs = ["fit", "label", "n", *Z, "cost"], list(Z)

    def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {fit: np.zeros((len(centres), 5)) for fit, centres in fits.items()}
        for part in parts:
            points = part[zs].to_numpy(dtype=np.float64).T
            for fit, centres in fits.items():
                d2 = sum((x[:, None] - c[None, :]) ** 2 for x, c in zip(points, centres.T))
                label = d2.argmin(axis=1)
                for i, weights in enumerate([None, *points, d2.min(axis=1)]):
                    found[fit][:, i] += np.bincount(label, weights, len(centres))
        yield pd.concat([pd.DataFrame(np.column_stack([np.full(len(f), fit), np.arange(len(f)), f]), columns=columns)
                         for fit, f in found.items()])

    return sums


def fit_together(scaled: DataFrame, ks: list[int], seeds: list[int], max_iter: int = 300,
                 parallelism: int = 8) -> list[tuple[float, list[list[float]]]]:
    """k-means fits for all pairs of ``ks`` and ``seeds``, given in parallel lists: (cost, centres) of each.

    MLlib picks each fit's first centres. All fits then move their centres in the same passes over
    the points, so the number of passes is that of the slowest fit and not the sum over all fits.
    A fit ends as in MLlib, once no centre moves by more than ``CENTRE_TOLERANCE``.
    """
    # A pass is short, so tasks with few points each would cost more than the work itself.
    points = scaled.select(*Z).coalesce(math.ceil(scaled.count() / PASS_ROWS) or 1)
    vectors = VectorAssembler(inputCols=Z, outputCol="features").transform(points).persist()
    vectors.count()

    def start(k: int, seed: int) -> np.ndarray:
        return np.array(KMeans(k=k, seed=seed, maxIter=0, featuresCol="features", predictionCol="raw_cluster").fit(vectors).clusterCenters())

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        centres = list(pool.map(start, ks, seeds))
    costs, moving = [0.0] * len(centres), set(range(len(centres)))
    for _ in range(max_iter):
        if not moving:
            break
        sums = vectors.select(*Z).mapInPandas(_nearest_sums({i: centres[i] for i in moving}), f"fit double, label double, n double, {', '.join(f'{z} double' for z in Z)}, cost double")
        rows = np.array(sums.groupBy("fit", "label").agg(*[F.sum(c) for c in ("n", *Z, "cost")]).collect())
        for i in list(moving):
            own = rows[rows[:, 0] == i]
            costs[i] = float(own[:, 6].sum())
            own = own[own[:, 2] > 0]
            moved = centres[i].copy()
            moved[own[:, 1].astype(int)] = own[:, 3:6] / own[:, 2:3]
            if (((moved - centres[i]) ** 2).sum(axis=1) <= CENTRE_TOLERANCE ** 2).all():
                moving.discard(i)
            centres[i] = moved
    vectors.unpersist()
    return [(cost, c.tolist()) for cost, c in zip(costs, centres)]


def nearest_cluster(scaled: DataFrame, centres: list[list[float]]) -> DataFrame:
    """(CustomerID, z..., Cluster) with the number of the nearest of ``centres``."""
    return scaled.select("CustomerID", *Z, _centre_array(centres).alias("_c")).select(
        "CustomerID", *Z, nearest(F.col("_c"))["label"].alias("Cluster"))


def _centre_array(centres: list[list[float]]) -> Column:
    return F.array(*(F.struct(F.lit(i).alias("label"), F.lit(None).cast("string").alias("name"),
                              *(F.lit(x).alias(z) for x, z in zip(c, Z))) for i, c in enumerate(centres)))


def settle_clusters(scaled: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Moves ``centres`` to the means of their points until no point changes cluster.

    Every round is one aggregate over ``scaled`` that returns the k means and how many points
    are now nearer to another centre than to that of the last round. The centres stay plain
    numbers, so the plan is the same in every round. Returns (CustomerID, z..., raw_cluster), in
    which every point is nearest to the mean of its own cluster.
    """
    last = None
    while True:
        placed = scaled.select(*Z, _centre_array(centres).alias("_now"), _centre_array(last or centres).alias("_last"))
        placed = placed.select(*Z, "_now", nearest(F.col("_now")).alias("_best"), nearest(F.col("_last"))["label"].alias("_old"))
        kept = F.filter("_now", lambda c: c["label"] == F.col("_old"))
        moved = nearest(kept)["d2"] > F.col("_best.d2") + 1e-9
        means = placed.groupBy(F.col("_best.label").alias("label")).agg(
            F.sum(moved.cast("long")).alias("moved"), *[F.avg(z).alias(z) for z in Z]).collect()
        if last is not None and not sum(r["moved"] for r in means):
            break
        found = {r["label"]: [r[z] for z in Z] for r in means}
        last, centres = centres, [found.get(i, c) for i, c in enumerate(centres)]
    return nearest_cluster(scaled, last).withColumnRenamed("Cluster", "raw_cluster")


def renumber_clusters(rfm: DataFrame, raw: DataFrame) -> DataFrame:
    """Map raw k-means ids to stable segment ids for k = 4.

    Highest mean Monetary becomes 2, the next 3; of the other two, the higher
    mean Recency becomes 1 and the last 0. For other k, ids follow descending
    mean Monetary. Returns (raw_cluster, Cluster) with one row per cluster.
    """
    means = rfm.join(raw.select("CustomerID", "raw_cluster"), "CustomerID").groupBy("raw_cluster").agg(
        F.avg(as_double("Monetary")).alias("m"), F.avg(as_double("Recency")).alias("r"))
    ranked = means.select("raw_cluster", F.struct(F.col("m"), F.col("r"), F.col("raw_cluster")).alias("s"))
    arr = ranked.agg(F.sort_array(F.collect_list("s"), asc=False).alias("a"))
    # a[0], a[1] have the highest Monetary; the remaining ones are ordered by Recency.
    four = F.size("a") == 4
    rest = F.sort_array(F.transform(F.slice("a", 3, 2), lambda x: F.struct(x["r"], x["raw_cluster"])), asc=False)
    mapping = F.when(four, F.array(
        F.struct(F.col("a")[0]["raw_cluster"].alias("raw_cluster"), F.lit(2).alias("Cluster")),
        F.struct(F.col("a")[1]["raw_cluster"].alias("raw_cluster"), F.lit(3).alias("Cluster")),
        F.struct(rest[0]["raw_cluster"].alias("raw_cluster"), F.lit(1).alias("Cluster")),
        F.struct(rest[1]["raw_cluster"].alias("raw_cluster"), F.lit(0).alias("Cluster")),
    )).otherwise(F.transform("a", lambda x, i: F.struct(x["raw_cluster"].alias("raw_cluster"),
                                                          i.cast("int").alias("Cluster"))))
    return arr.select(F.inline(mapping))
