"""Model jobs: planted clusters and signals, renumbering, saved models, the holdout split."""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.functions.ranking import top_k, with_global_position
from tillroll.operators import segments as G
from tillroll.plans.models import train_segments


def planted_rfm(spark, n_per=40):
    # Four tight, well separated groups of customers (made-up values).
    centres = [(5, 2, 100.0), (300, 1, 80.0), (10, 40, 50000.0), (8, 12, 9000.0)]
    rng = random.Random(5)
    rows, truth = [], {}
    cid = 0
    for g, (r, f, m) in enumerate(centres):
        for _ in range(n_per):
            rows.append((cid, r + rng.randint(0, 2), f + rng.randint(0, 1), m * (1 + rng.uniform(-0.01, 0.01))))
            truth[cid] = g
            cid += 1
    df = spark.createDataFrame(rows, "CustomerID long, Recency long, Frequency long, Monetary double")
    return df, truth


def test_planted_clusters_are_recovered_and_renumbered(spark):
    rfm, truth = planted_rfm(spark)
    clusters, _, centres = train_segments(rfm, k=4, restarts=3)
    got = {r["CustomerID"]: r["Cluster"] for r in clusters.collect()}
    groups = {}
    for cid, g in truth.items():
        groups.setdefault(g, set()).add(got[cid])
    assert all(len(v) == 1 for v in groups.values())  # each planted group is one cluster
    # Highest spend is 2, next 3, the higher recency of the rest 1, the last 0.
    assert {g: next(iter(v)) for g, v in groups.items()} == {2: 2, 3: 3, 1: 1, 0: 0}
    # Every customer is nearest to the mean of its own cluster.
    scaled = clusters.select("CustomerID", *G.Z, "Cluster")
    check = G.with_centres(scaled, centres, name_col=None).select(
        "Cluster", G.nearest(F.col("_centres"))["label"].alias("n"))
    assert check.where(F.col("n") != F.col("Cluster")).count() == 0


def test_clusters_settle_however_many_rounds_it_takes(spark):
    # Made-up points without groups and a start in one corner: 13 rounds.
    rng = random.Random(4)
    points = spark.createDataFrame([(i, *(rng.random() * 10 for _ in G.Z)) for i in range(300)],
                                   "CustomerID long, z_recency double, z_frequency double, z_monetary double").persist()
    settled = G.settle_clusters(points, [[0.1 * i, 0.0, 0.0] for i in range(4)])
    means = settled.groupBy(F.col("raw_cluster").alias("Cluster")).agg(*[F.avg(z).alias(z) for z in G.Z])
    assert means.count() == 4
    best = G.with_centres(settled, means, name_col=None).withColumn("best", G.nearest(F.col("_centres")))
    own = F.filter("_centres", lambda c: c["label"] == F.col("raw_cluster"))
    assert best.where(G.nearest(own)["d2"] > F.col("best.d2") + 1e-6).count() == 0


def planted_clv(spark, n=400):
    rng = random.Random(9)
    rows = []
    for cid in range(n):
        m = rng.uniform(0, 1000)
        rows.append((cid, rng.randint(1, 300), rng.randint(1, 20), m, 800.0 if m > 500 else 50.0))
    return spark.createDataFrame(rows, "CustomerID long, Recency long, Frequency long, Monetary double, "
                                       "FutureSpend double")


def test_global_position_matches_sorted_order(spark):
    df = spark.createDataFrame([(x,) for x in random.Random(1).sample(range(10_000), 500)], "v long").repartition(7)
    got = [r["v"] for r in with_global_position(df, [F.col("v")]).orderBy("position").collect()]
    positions = [r["position"] for r in with_global_position(df, [F.col("v")]).collect()]
    assert got == sorted(got) and sorted(positions) == list(range(1, 501))


def test_top_k_ranks_first_rows(spark):
    df = spark.createDataFrame([(i % 7, str(i)) for i in range(50)], "a long, b string")
    rows = top_k(df, [F.desc("a"), F.asc("b")], 3).collect()
    assert [(r["rank"], r["a"], r["b"]) for r in rows] == [(1, 6, "13"), (2, 6, "20"), (3, 6, "27")]


def test_fits_that_share_their_passes_end_at_the_means_of_their_points(spark):
    at = [(x + dx, x, 0.0) for x in (0.0, 10.0, 50.0) for dx in (-1.0, 0.0, 1.0)]
    scaled = spark.createDataFrame([(i, *p) for i, p in enumerate(at)], f"CustomerID long, {', '.join(f'{z} double' for z in G.Z)}")
    fits = G.fit_together(scaled, [2, 2, 2, 3, 3, 3, 3], [42, 43, 44, 42, 43, 44, 45])
    for found, cost, means in ((fits[:3], 306.0, (5.0, 50.0)), (fits[3:], 6.0, (0.0, 10.0, 50.0))):
        best = min(found)
        assert best[0] == pytest.approx(cost) and sorted(best[1]) == [pytest.approx([x, x, 0.0]) for x in means]
