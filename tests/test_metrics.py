"""Metric operators on hand-computed vectors."""

import math

import pytest
from tillroll.operators import segments as G


def points(spark, values, labels):
    rows = [(i, lab, float(v), 0.0, 0.0) for i, (v, lab) in enumerate(zip(values, labels))]
    return spark.createDataFrame(rows, "CustomerID long, Cluster int, z_recency double, z_frequency double, "
                                       "z_monetary double")


def test_scaler_uses_population_std(spark):
    rfm = spark.createDataFrame([(i, v, 1, 1.0) for i, v in enumerate([0, 2, 10, 12])],
                                "CustomerID long, Recency long, Frequency long, Monetary double")
    stats = G.scaler_stats(rfm).first()
    assert stats["mean_Recency"] == 6 and stats["std_Recency"] == pytest.approx(5.099020, abs=1e-6)
    z = {r["CustomerID"]: r for r in G.standardize(rfm).collect()}
    assert z[0]["z_frequency"] == 0.0  # constant column scales to 0


def test_nearest_centre_ties_go_to_lower_cluster(spark):
    centres = spark.createDataFrame([(1, "B", 1.0, 0.0, 0.0), (0, "A", -1.0, 0.0, 0.0), (2, None, 5.0, 0.0, 0.0)],
                                    "Cluster int, Segment string, z_recency double, z_frequency double, "
                                    "z_monetary double")
    scaled = spark.createDataFrame([(7, 0.0, 0.0, 0.0), (8, 4.9, 0.0, 0.0)],
                                   "CustomerID long, z_recency double, z_frequency double, z_monetary double")
    got = {r["CustomerID"]: (r["Cluster"], r["Segment"]) for r in G.assign_segments(scaled, centres).collect()}
    assert got == {7: (0, "A"), 8: (2, "Segment 2")}


def test_customer_directory_marks_unknown(spark):
    rfm = spark.createDataFrame([(1, 5, 2, 10.0), (2, 9, 1, 3.0)],
                                "CustomerID long, Recency long, Frequency long, Monetary double")
    clusters = spark.createDataFrame([(1, 2)], "CustomerID long, Cluster int")
    names = spark.createDataFrame([(2, "Champions")], "Cluster int, Segment string")
    got = {r["CustomerID"]: (r["Cluster"], r["Segment"]) for r in G.customer_directory(rfm, clusters, names).collect()}
    assert got == {1: (2, "Champions"), 2: (None, "Unknown")}
    empty = spark.createDataFrame([], "CustomerID long, Cluster int")
    assert {r["Segment"] for r in G.customer_directory(rfm, empty).collect()} == {"Unknown"}
