"""Distributions of customer metrics: equal-width histograms, Gaussian density
curves, approximate quartiles and approximate distinct counts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_format(df: DataFrame, columns: list[str], key: str = "metric", value: str = "v") -> DataFrame:
    """Unpivot ``columns`` into (metric, v) rows with v as double."""
    pairs = F.array(*[F.struct(F.lit(c).alias(key), F.col(c).cast("double").alias(value)) for c in columns])
    return df.select(F.inline(pairs))


def _with_stats(values: DataFrame, stats: DataFrame, names: list[str]) -> DataFrame:
    """``values`` with the columns ``names`` of their metric's row in ``stats``.

    The few rows travel as one map value, so no metric's values gather in one task as in a join.
    """
    by_metric = stats.agg(F.map_from_entries(F.collect_list(F.struct("metric", F.struct(*names))))).scalar()
    return values.withColumn("_stats", F.element_at(by_metric, F.col("metric"))).select(*values.columns, "_stats.*")


def histogram(df: DataFrame, columns: list[str], bins: int = 40) -> DataFrame:
    """Equal-width histogram per column: (metric, bin, lo, hi, count), empty bins included.

    w = (max - min) / bins; bin = floor((v - min) / w) with the maximum in the
    last bin; when max = min every value is in bin 0 and w = 0. Values are
    counted by a grouped aggregate; the bin skeleton comes from the per-metric
    min/max row (one row per metric).
    """
    values = long_format(df, columns).where(F.col("v").isNotNull())
    stats = values.groupBy("metric").agg(F.min("v").alias("lo_v"), F.max("v").alias("hi_v"))
    width = (F.col("hi_v") - F.col("lo_v")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("v") - F.col("lo_v")) / width).cast("int")
    binned = _with_stats(values, stats, ["lo_v", "hi_v"]).select(
        "metric", F.when(width == 0, F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).alias("bin"))
    counts = binned.groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("count"))
    skeleton = stats.select("metric", "lo_v", width.alias("w"),
                            F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lo = F.col("lo_v") + F.col("bin") * F.col("w")
    return (skeleton.join(counts, ["metric", "bin"], "left")
            .select("metric", F.col("bin").cast("int").alias("bin"), lo.alias("lo"),
                    (lo + F.col("w")).alias("hi"), F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


_SQRT_2PI = math.sqrt(2.0 * math.pi)


def _kernel_sums(points: int):
    def run(batches):
        for pdf in batches:
            out = []
            for metric, g in pdf.groupby("metric", sort=False):
                lo, hi, h = g["lo_v"].iloc[0], g["hi_v"].iloc[0], g["h"].iloc[0]
                if not (h > 0):
                    continue
                grid = lo + np.arange(points) * ((hi - lo) / (points - 1))
                v = g["v"].to_numpy(dtype=np.float64)
                sums = np.zeros(points)
                for start in range(0, len(v), 4096):
                    u = (grid[:, None] - v[None, start:start + 4096]) / h
                    sums += np.exp(-0.5 * u * u).sum(axis=1)
                out.append(pd.DataFrame({"metric": metric, "point": np.arange(points, dtype=np.int32),
                                         "ksum": sums}))
            if out:
                yield pd.concat(out, ignore_index=True)
    return run


def density_curves(df: DataFrame, columns: list[str], points: int = 200, bins: int = 40) -> DataFrame:
    """Gaussian kernel density per column on a grid from min to max.

    Bandwidth h = s x n^(-1/5) with s the sample std. Each task adds up the
    kernel over its own values for all grid points (one row per grid point and
    metric leaves the task); the partial sums are then aggregated. ``scaled``
    puts the curve on the count scale of a ``bins``-bin histogram. Density is
    null when n < 2 or s = 0.
    """
    values = long_format(df, columns).where(F.col("v").isNotNull())
    stats = values.groupBy("metric").agg(
        F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
        F.min("v").alias("lo_v"), F.max("v").alias("hi_v"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    tagged = _with_stats(values, stats, ["lo_v", "hi_v", "h"])
    sums = tagged.mapInPandas(_kernel_sums(points), "metric string, point int, ksum double") \
        .groupBy("metric", "point").agg(F.sum("ksum").alias("ksum"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("lo_v") + F.col("point") * ((F.col("hi_v") - F.col("lo_v")) / F.lit(float(points - 1)))
    valid = (F.col("n") >= 2) & (F.col("s") > 0)
    density = F.when(valid, F.coalesce(F.col("ksum"), F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(_SQRT_2PI)))
    scaled = density * F.col("n") * (F.col("hi_v") - F.col("lo_v")) / F.lit(float(bins))
    return grid.join(sums, ["metric", "point"], "left").select(
        "metric", F.col("point").cast("int").alias("point"), x.alias("x"),
        density.alias("density"), scaled.alias("scaled"))


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """p25, p50, p75 per column from a mergeable quantile sketch (rank error <= n / accuracy)."""
    levels = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), levels, accuracy).alias(c) for c in columns])
    items = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c)[0].alias("p25"), F.col(c)[1].alias("p50"),
                               F.col(c)[2].alias("p75")) for c in columns])
    return row.select(F.inline(items))


def approx_distinct(df: DataFrame, columns: dict[str, str], exact_below: int = 10_000,
                    lg_config_k: int = 16) -> DataFrame:
    """Distinct counts: HLL sketch estimates, made exact for small cardinalities.

    A first pass builds one mergeable HLL sketch per column (``2^lg_config_k``
    buckets; relative standard error about 1.04 / sqrt(2^lg_config_k), 0.4% at
    the default) and reads its estimate. Columns estimated below
    ``exact_below`` are then counted exactly, which is cheap because their
    map-side distinct sets are small. ``columns`` maps output name to input
    column. Null values are not counted.
    """
    estimates = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k)).alias(name)
                         for name, c in columns.items()]).first()
    small = [name for name in columns if estimates[name] < exact_below]
    exact = df.agg(*[F.count_distinct(columns[name]).alias(name) for name in small]).first() if small else None
    values = {name: float(exact[name] if name in small else estimates[name]) for name in columns}
    return df.sparkSession.createDataFrame([tuple(values[n] for n in columns)],
                                           ", ".join(f"{n} double" for n in columns))
