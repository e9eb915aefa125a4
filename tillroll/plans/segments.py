"""Jobs: standardised RFM, segment assignment to saved centres, segment summaries,
clustering scores, probe customers and metric distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cluster_quality as Q
from tillroll.operators import distributions as D
from tillroll.operators import segments as G
from tillroll.operators.features import customer_rfm as rfm_op
from tillroll.plans.cleaning import clean, with_clean
from tillroll.sources.tables import segment_model

# z-scores and nearest saved centre, shared by the queries below.
_SEGMENT_CTES = """,
stats AS (
  SELECT avg(CAST(Recency AS DOUBLE)) AS mr, stddev_pop(CAST(Recency AS DOUBLE)) AS sr,
         avg(CAST(Frequency AS DOUBLE)) AS mf, stddev_pop(CAST(Frequency AS DOUBLE)) AS sf,
         avg(CAST(Monetary AS DOUBLE)) AS mm, stddev_pop(CAST(Monetary AS DOUBLE)) AS sm
  FROM rfm
),
z AS (
  SELECT CustomerID,
         CASE WHEN sr = 0 THEN 0.0 ELSE (Recency - mr) / sr END AS z_recency,
         CASE WHEN sf = 0 THEN 0.0 ELSE (Frequency - mf) / sf END AS z_frequency,
         CASE WHEN sm = 0 THEN 0.0 ELSE (CAST(Monetary AS DOUBLE) - mm) / sm END AS z_monetary
  FROM rfm, stats
),
assigned AS (
  SELECT CustomerID, Cluster, coalesce(Segment, 'Segment ' || Cluster) AS Segment FROM (
    SELECT z.CustomerID, m.Cluster, m.Segment,
           row_number() OVER (PARTITION BY z.CustomerID ORDER BY
             (z.z_recency - m.z_recency) ** 2 + (z.z_frequency - m.z_frequency) ** 2
             + (z.z_monetary - m.z_monetary) ** 2, m.Cluster) AS pick
    FROM z, segment_model m)
  WHERE pick = 1
),
profiles AS (
  SELECT a.Cluster, avg(CAST(r.Recency AS DOUBLE)) AS Recency, avg(CAST(r.Frequency AS DOUBLE)) AS Frequency,
         avg(CAST(r.Monetary AS DOUBLE)) AS Monetary
  FROM rfm r JOIN assigned a USING (CustomerID) GROUP BY a.Cluster
),
pts AS (SELECT z.*, a.Cluster FROM z JOIN assigned a USING (CustomerID))
"""


def with_segments(body: str) -> str:
    return with_clean(_SEGMENT_CTES + body)


RFM_STANDARDIZE_SQL = with_segments("SELECT CustomerID, z_recency, z_frequency, z_monetary FROM z")

ASSIGN_SEGMENTS_SQL = with_segments("SELECT CustomerID, CAST(Cluster AS INTEGER) AS Cluster, Segment FROM assigned")

SEGMENT_SIZES_SQL = with_segments(
    "SELECT CAST(Cluster AS INTEGER) AS Cluster, count(*) AS customers FROM assigned GROUP BY Cluster")

SEGMENT_PROFILES_SQL = with_segments(
    "SELECT CAST(Cluster AS INTEGER) AS Cluster, Recency, Frequency, Monetary FROM profiles")

SILHOUETTE_SCORE_SQL = with_segments(""",
pairs AS (
  SELECT p.CustomerID, p.Cluster AS own, q.Cluster AS other,
         sum(sqrt((p.z_recency - q.z_recency) ** 2 + (p.z_frequency - q.z_frequency) ** 2
                  + (p.z_monetary - q.z_monetary) ** 2)) AS dsum, count(*) AS cnt
  FROM pts p, pts q GROUP BY 1, 2, 3
),
per AS (
  SELECT CustomerID,
         max(CASE WHEN own = other THEN cnt END) AS own_cnt,
         max(CASE WHEN own = other THEN dsum END) / (max(CASE WHEN own = other THEN cnt END) - 1) AS a,
         min(CASE WHEN own <> other THEN dsum / cnt END) AS b
  FROM pairs GROUP BY CustomerID
)
SELECT CASE WHEN (SELECT count(DISTINCT Cluster) FROM pts) < 2 THEN NULL ELSE
  avg(CASE WHEN own_cnt <= 1 THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END)
  END AS silhouette
FROM per""")

CALINSKI_HARABASZ_SCORE_SQL = with_segments(""",
cs AS (
  SELECT Cluster, count(*) AS n, avg(z_recency) AS mr, avg(z_frequency) AS mf, avg(z_monetary) AS mm,
         var_pop(z_recency) + var_pop(z_frequency) + var_pop(z_monetary) AS v
  FROM pts GROUP BY Cluster
),
tot AS (SELECT sum(n) AS n, count(*) AS k, sum(n * mr) / sum(n) AS gr, sum(n * mf) / sum(n) AS gf,
               sum(n * mm) / sum(n) AS gm FROM cs),
bw AS (SELECT sum(cs.n * ((cs.mr - gr) ** 2 + (cs.mf - gf) ** 2 + (cs.mm - gm) ** 2)) AS b,
              sum(cs.n * cs.v) AS w, max(tot.n) AS n, max(tot.k) AS k FROM cs, tot)
SELECT CASE WHEN k < 2 THEN NULL WHEN w = 0 THEN 1.0 ELSE (b / (k - 1)) / (w / (n - k)) END AS calinski_harabasz
FROM bw""")

DAVIES_BOULDIN_SCORE_SQL = with_segments(""",
c AS (SELECT Cluster, avg(z_recency) AS cr, avg(z_frequency) AS cf, avg(z_monetary) AS cm FROM pts GROUP BY Cluster),
s AS (SELECT p.Cluster, avg(sqrt((p.z_recency - c.cr) ** 2 + (p.z_frequency - c.cf) ** 2
                                  + (p.z_monetary - c.cm) ** 2)) AS s
      FROM pts p JOIN c USING (Cluster) GROUP BY p.Cluster),
cc AS (SELECT c.*, s.s FROM c JOIN s USING (Cluster)),
worst AS (
  SELECT i.Cluster,
         max(CASE WHEN d = 0 THEN 0.0 ELSE (i.s + j.s) / d END) AS r
  FROM cc i JOIN cc j ON i.Cluster <> j.Cluster,
       LATERAL (SELECT sqrt((i.cr - j.cr) ** 2 + (i.cf - j.cf) ** 2 + (i.cm - j.cm) ** 2) AS d)
  GROUP BY i.Cluster
)
SELECT CASE WHEN (SELECT count(*) FROM cc) < 2 THEN NULL ELSE (SELECT avg(r) FROM worst) END AS davies_bouldin
""")

PROBE_PROFILES_SQL = with_segments(""",
q AS (
  SELECT quantile_cont(CAST(Recency AS DOUBLE), [0.1, 0.5, 0.9]) AS qr,
         quantile_cont(CAST(Frequency AS DOUBLE), [0.1, 0.5, 0.9]) AS qf,
         quantile_cont(CAST(Monetary AS DOUBLE), [0.1, 0.5, 0.9]) AS qm
  FROM rfm
),
probes AS (
  SELECT 'at_risk' AS profile, qr[3] AS Recency, qf[1] AS Frequency, qm[1] AS Monetary FROM q
  UNION ALL SELECT 'loyal', qr[2], qf[3], qm[2] FROM q
  UNION ALL SELECT 'champion', qr[1], qf[3], qm[3] FROM q
),
pz AS (
  SELECT profile, Recency, Frequency, Monetary,
         CASE WHEN sr = 0 THEN 0.0 ELSE (Recency - mr) / sr END AS zr,
         CASE WHEN sf = 0 THEN 0.0 ELSE (Frequency - mf) / sf END AS zf,
         CASE WHEN sm = 0 THEN 0.0 ELSE (Monetary - mm) / sm END AS zm
  FROM probes, stats
)
SELECT profile, Recency, Frequency, Monetary, CAST(Cluster AS INTEGER) AS predicted_cluster FROM (
  SELECT pz.*, m.Cluster, row_number() OVER (PARTITION BY profile ORDER BY
    (zr - m.z_recency) ** 2 + (zf - m.z_frequency) ** 2 + (zm - m.z_monetary) ** 2, m.Cluster) AS pick
  FROM pz, segment_model m)
WHERE pick = 1""")

CUSTOMER_VS_SEGMENT_SQL = with_segments("""
SELECT m.CustomerID, m.Metric, t.Target,
       CASE WHEN t.Target = 'Customer' THEN m.own ELSE coalesce(m.seg, m.own) END AS Value
FROM (
  SELECT r.CustomerID, 'Recency' AS Metric, CAST(r.Recency AS DOUBLE) AS own, p.Recency AS seg
  FROM rfm r JOIN assigned a USING (CustomerID) LEFT JOIN profiles p USING (Cluster)
  UNION ALL
  SELECT r.CustomerID, 'Frequency', CAST(r.Frequency AS DOUBLE), p.Frequency
  FROM rfm r JOIN assigned a USING (CustomerID) LEFT JOIN profiles p USING (Cluster)
  UNION ALL
  SELECT r.CustomerID, 'Monetary', CAST(r.Monetary AS DOUBLE), p.Monetary
  FROM rfm r JOIN assigned a USING (CustomerID) LEFT JOIN profiles p USING (Cluster)
) m
CROSS JOIN (VALUES ('Customer'), ('Segment Avg')) t(Target)""")

CUSTOMER_POSITION_SQL = with_segments("""
SELECT r.CustomerID, r.Frequency, r.Monetary, CAST(a.Cluster AS INTEGER) AS Cluster,
       CASE WHEN r.CustomerID = (SELECT min(CustomerID) FROM rfm) THEN 'Current' ELSE 'Others' END AS role
FROM rfm r JOIN assigned a USING (CustomerID)""")

SEGMENT_MONTHLY_REVENUE_SQL = with_segments("""
SELECT strftime(c.InvoiceDate, '%Y-%m') AS Month, a.Segment, CAST(sum(c.TotalPrice) AS DECIMAL(38,3)) AS revenue
FROM clean c JOIN assigned a USING (CustomerID) GROUP BY 1, 2""")

_HISTOGRAM_BODY = """
SELECT '{m}' AS metric, CAST(b.bin AS INTEGER) AS bin, lo_v + b.bin * w AS lo, lo_v + b.bin * w + w AS hi,
       CAST(count(v.x) AS BIGINT) AS count
FROM (SELECT min(CAST({m} AS DOUBLE)) AS lo_v, (max(CAST({m} AS DOUBLE)) - min(CAST({m} AS DOUBLE))) / 40.0 AS w
      FROM rfm) s
CROSS JOIN range(40) b(bin)
LEFT JOIN (SELECT CAST({m} AS DOUBLE) AS x FROM rfm) v
  ON b.bin = CASE WHEN s.w = 0 THEN 0 ELSE least(CAST(floor((v.x - s.lo_v) / s.w) AS INTEGER), 39) END
GROUP BY b.bin, lo_v, w"""

RFM_HISTOGRAMS_SQL = with_clean("\nUNION ALL".join(_HISTOGRAM_BODY.format(m=m) for m in G.RFM))

_DENSITY_BODY = """
SELECT '{m}' AS metric, CAST(g.point AS INTEGER) AS point, lo_v + g.point * (hi_v - lo_v) / 199.0 AS x,
       CASE WHEN n >= 2 AND s > 0 THEN sum(exp(-0.5 * ((lo_v + g.point * (hi_v - lo_v) / 199.0 - v.x) / h) ** 2))
            / (n * h * sqrt(2 * pi())) END AS density,
       CASE WHEN n >= 2 AND s > 0 THEN sum(exp(-0.5 * ((lo_v + g.point * (hi_v - lo_v) / 199.0 - v.x) / h) ** 2))
            / (n * h * sqrt(2 * pi())) * n * (hi_v - lo_v) / 40.0 END AS scaled
FROM (SELECT count(*) AS n, stddev_samp(CAST({m} AS DOUBLE)) AS s, min(CAST({m} AS DOUBLE)) AS lo_v,
             max(CAST({m} AS DOUBLE)) AS hi_v,
             stddev_samp(CAST({m} AS DOUBLE)) * pow(count(*), -0.2) AS h FROM rfm) st
CROSS JOIN range(200) g(point)
CROSS JOIN (SELECT CAST({m} AS DOUBLE) AS x FROM rfm) v
GROUP BY g.point, n, s, lo_v, hi_v, h"""

RFM_DENSITY_CURVES_SQL = with_clean("\nUNION ALL".join(_DENSITY_BODY.format(m=m) for m in G.RFM))



def _rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_op(clean(spark, tables_dir))


def _assigned(spark: SparkSession, tables_dir: str):
    rfm = _rfm(spark, tables_dir)
    scaled = G.standardize(rfm)
    return rfm, scaled, G.assign_segments(scaled, segment_model(spark, tables_dir))


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, scaled, assigned = _assigned(spark, tables_dir)
    return scaled.join(assigned.select("CustomerID", "Cluster"), "CustomerID")


def rfm_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of recency, frequency and monetary value (population std)."""
    return G.standardize(_rfm(spark, tables_dir))


def assign_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest saved segment centre and segment name per customer."""
    return _assigned(spark, tables_dir)[2]


def segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per segment."""
    return G.segment_sizes(_assigned(spark, tables_dir)[2])


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unscaled R, F, M per segment."""
    rfm, _, assigned = _assigned(spark, tables_dir)
    return G.segment_profiles(rfm, assigned)


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean silhouette of the saved-centre assignment in z-space."""
    return Q.silhouette(_points(spark, tables_dir))


def approx_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette estimated on a deterministic sample scored against all points."""
    return Q.approx_silhouette(_points(spark, tables_dir))


def calinski_harabasz_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calinski-Harabasz score of the saved-centre assignment."""
    return Q.calinski_harabasz(_points(spark, tables_dir))


def davies_bouldin_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Davies-Bouldin score of the saved-centre assignment."""
    return Q.davies_bouldin(_points(spark, tables_dir))


def probe_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three synthetic customers from RFM quantiles, scored against the saved centres."""
    return G.probe_profiles(_rfm(spark, tables_dir), segment_model(spark, tables_dir))


def customer_vs_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's R, F, M beside its segment's averages."""
    rfm, _, assigned = _assigned(spark, tables_dir)
    return G.customer_vs_segment(rfm, assigned, G.segment_profiles(rfm, assigned))


def customer_position(spark: SparkSession, tables_dir: str, customer_id: int | None = None) -> DataFrame:
    """Segment points of all customers with one flagged; by default the first id of the selector."""
    rfm, _, assigned = _assigned(spark, tables_dir)
    if customer_id is None:
        chosen = rfm.select(F.min("CustomerID")).first()[0]
    else:
        chosen = customer_id
    return G.customer_position(rfm, assigned, chosen)


def segment_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue split by segment."""
    tx = clean(spark, tables_dir)
    rfm = rfm_op(tx)
    assigned = G.assign_segments(G.standardize(rfm), segment_model(spark, tables_dir))
    return G.segment_monthly_revenue(tx, assigned)


def rfm_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty-bin equal-width histograms of R, F and M."""
    return D.histogram(_rfm(spark, tables_dir), G.RFM, bins=40)


def rfm_density_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian density curves over the RFM histograms."""
    return D.density_curves(_rfm(spark, tables_dir), G.RFM, points=200, bins=40)


def approx_rfm_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of R, F and M from a quantile sketch."""
    return D.approx_quartiles(_rfm(spark, tables_dir), G.RFM)


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers, products, invoices and countries (exact when small)."""
    return D.approx_distinct(clean(spark, tables_dir), {
        "customers": "CustomerID", "products": "StockCode", "invoices": "InvoiceNo", "countries": "Country"})
