"""Laws of the serving jobs: profiles, batch lookups and holdout scoring."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import baskets, jobs, models, warehouse


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def test_profiles_agree_with_their_parts(spark, tables):
    profiles = {r["CustomerID"]: r for r in jobs.customer_profiles(spark, tables).collect()}
    rfm = {r["CustomerID"]: r for r in warehouse.customer_rfm(spark, tables).collect()}
    assert set(profiles) == set(rfm)
    counts = {r["CustomerID"]: r["n"] for r in warehouse.customer_items(spark, tables)
              .groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n")).collect()}
    recs = {}
    for r in baskets.recommend_from_saved_rules(spark, tables).collect():
        recs.setdefault(r["CustomerID"], {})[r["rank"]] = r["item"]
    for cid, p in profiles.items():
        assert (p["Recency"], p["Frequency"], p["Monetary"]) == \
            (rfm[cid]["Recency"], rfm[cid]["Frequency"], rfm[cid]["Monetary"])
        assert p["item_count"] == counts.get(cid, 0)
        assert p["recommendations"] == [recs[cid][k] for k in sorted(recs.get(cid, {}))]
        assert p["predicted_spend"] is not None and p["Segment"] is not None


def test_lookups_answer_every_request(spark, tables):
    answers = jobs.profile_lookup_batch(spark, tables).collect()
    requests = spark.read.parquet(os.path.join(tables, "profile_requests.parquet"))
    assert len(answers) == requests.count()
    profiles = {r["CustomerID"]: r for r in jobs.customer_profiles(spark, tables).collect()}
    for a in answers:
        assert a["found"] == (a["customer_id"] is not None and a["customer_id"] in profiles)
        if a["found"]:
            p = profiles[a["customer_id"]]
            assert (a["Segment"], a["Frequency"], a["Monetary"], a["item_count"], a["recommendations"]) == \
                (p["Segment"], p["Frequency"], p["Monetary"], p["item_count"], p["recommendations"])
        else:
            assert a["Segment"] is None and a["recommendations"] is None


def test_lookups_read_stored_profiles(spark, tables):
    files = sorted(jobs.customer_profiles(spark, tables).inputFiles())
    jobs.profile_lookup_batch(spark, tables).collect()
    stored = jobs.stored_profiles(spark, tables)
    assert sorted(stored.inputFiles()) == files  # a new build would have new file names


def test_each_profile_file_has_its_own_customers(spark, tmp_path):
    jobs.write_profiles(spark.range(1000).select((F.col("id") * 7 % 1000).alias("CustomerID")), str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/{jobs.PROFILE}")
    spans = stored.groupBy(F.input_file_name()).agg(F.min("CustomerID").alias("low"), F.max("CustomerID").alias("high")).orderBy("low").collect()
    assert stored.count() == 1000 and all(a["high"] < b["low"] for a, b in zip(spans, spans[1:]))


def test_holdout_scoring_laws(spark, tables):
    scored = models.fit_clv_model(spark, tables).collect()
    split = {r["CustomerID"]: r["is_test"] for r in models.holdout_split(spark, tables).collect()}
    assert {r["CustomerID"] for r in scored} == {c for c, t in split.items() if t}
    assert all(r["error"] == pytest.approx(r["predicted"] - r["actual"]) for r in scored)
    predicted = models.predict_clv(spark, tables)
    assert predicted.count() == warehouse.customer_rfm(spark, tables).count()
