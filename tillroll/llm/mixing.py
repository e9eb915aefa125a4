"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a queue in shuffled order. A document's virtual
finish time is the number of its source's words up to and including it, divided by
the source's target, so all sources reach time 1 when their targets are met. All
queues are merged by finish time and the mix ends where the total budget is spent.
A source with a target above its size starts its queue again, up to ``most`` times.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import WORD, stored

UNIT = ["source", "id", "size"]


def targets(sizes: Sequence[int], weights: Sequence[float], budget: float, most: int = 3) -> list[float]:
    """Shares ``budget`` by weight; what exceeds ``most`` times a source's size is shared again among the others."""
    capped: set[int] = set()
    while True:
        rest = budget - sum(most * sizes[i] for i in capped)
        weight = sum(w for i, w in enumerate(weights) if i not in capped)
        found = [most * sizes[i] if i in capped else max(0.0, rest) * w / weight for i, w in enumerate(weights)]
        above = {i for i, x in enumerate(found) if i not in capped and x > most * sizes[i]}
        if not above:
            return [float(x) for x in found]
        capped |= above


def _queues(units: DataFrame) -> DataFrame:
    """``units`` with ``upto``: the words of the source up to and including the row, in shuffled order.

    The order is cut into about as many slices as a slice has rows. Running sums within
    slices and over slice totals add up to the sum over the source, however large it is.
    """
    slices = math.ceil(math.log2(max(2, units.count())) / 2)
    units = units.withColumn("slice", F.shiftright("key", 64 - slices))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (units.groupBy("source", "slice").agg(F.sum("words").alias("total"))
               .select(F.col("source").alias("from"), F.col("slice").alias("part"),
                       F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source", "slice").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (units.withColumn("upto", F.sum("words").over(within))
            .join(offsets, F.col("source").eqNullSafe(F.col("from")) & (F.col("slice") == F.col("part")))
            .withColumn("upto", F.col("upto") + F.col("offset")).drop("from", "part", "offset", "slice"))


def _finish(copy: Column | int) -> Column:
    return (F.lit(copy) * F.col("source_size") + F.col("upto")) / F.col("target")


def _part(copy: Column | int) -> Column:
    """How many words of a row's copy are within the source's target: all, some of the last one, or none."""
    before = F.lit(copy) * F.col("source_size") + F.col("upto") - F.col("words")
    return F.least(F.col("words"), F.greatest(F.lit(0), F.floor("target") - before)).cast("long")


def _end_of_mix(queues: DataFrame, budget: float, most: int) -> tuple | None:
    """(finish, key, id, size) of the first copy that the budget has no room for, or None."""
    order = ["finish", "key", "id", "size"]
    line = stored(queues.filter("target > 0 and words > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
                  .select(_finish(F.col("copy")).alias("finish"), "key", "id", "size", _part(F.col("copy")).alias("words")).filter("words > 0")
                  .repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("part", F.spark_partition_id()), "mixing_line")
    spent = 0
    for part, words in sorted(tuple(r) for r in line.groupBy("part").agg(F.sum("words")).collect()):
        if spent + words > budget:
            running = F.sum("words").over(Window.partitionBy("part").orderBy(*order)
                                          .rowsBetween(Window.unboundedPreceding, 0))
            over = (line.filter(F.col("part") == part).withColumn("spent", running + F.lit(spent))
                    .filter(F.col("spent") > budget).orderBy(*order).select(*order).first())
            return tuple(over)
        spent += words
    return None


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", most: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``size``, ``source_size``, ``target``, ``copies`` and ``taken``, in words.

    The sources, in code point order with null last, weigh ``weights`` in turn. They share
    as many words as ``docs`` has; no source gets more than ``most`` times its size.
    ``taken`` says how many words the mix takes of the document, repeats counted. The last document of a source is taken in
    part, so that the source has its target to the word. ``copies`` is the nearest number of whole documents. A null
    text has no words. Rows with the same source, id and size are placed together. The
    driver holds one total for each source. A column ``mix`` of ``docs`` is replaced.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    units = stored(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"), size.alias("size"))
                   .groupBy(*UNIT).agg(F.count("*").alias("rows"))
                   .withColumn("words", F.col("size") * F.col("rows"))
                   .withColumn("key", F.xxhash64(F.lit(seed), "id", "size")), "mixing_units")
    sources = sorted(((r[0], r[1]) for r in units.groupBy("source").agg(F.sum("words")).collect()),
                     key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes = [n for _, n in sources]
    shares = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], sum(sizes), most) if sizes else []
    goals = spark.createDataFrame([(s, n, t) for (s, n), t in zip(sources, shares)],
                                  "goal string, source_size long, target double")
    queues = stored(_queues(units).join(goals, F.col("source").eqNullSafe(F.col("goal"))).drop("goal"),
                    "mixing_queues")
    end = _end_of_mix(queues, sum(sizes), most)
    taken = F.lit(0)
    for copy in range(most):
        here = F.struct(_finish(copy).alias("finish"), "key", "id", "size")
        fits = F.lit(True) if end is None else here < F.struct(*(
            F.lit(v).cast(kind) for v, kind in zip(end, ["double", "long", queues.schema["id"].dataType, "long"])))
        taken = taken + F.when((F.col("target") > 0) & (F.col("size") > 0) & fits, F.floor(_part(copy) / F.col("rows"))).otherwise(0)
    taken = taken.cast("long")
    copies = F.when(F.col("size") > 0, F.floor(taken / F.col("size") + 0.5)).otherwise(0).cast("int")
    plan = queues.select(F.col("source").alias("__source"), F.col("id").alias("__id"), F.col("size").alias("__size"),
                         F.struct("size", "source_size", "target", copies.alias("copies"), taken.alias("taken")).alias("mix"))
    kept = [c for c in docs.columns if c != "mix"]
    return (docs.select(*kept, size.alias("__words"))
            .join(plan, F.col(source_col).eqNullSafe(F.col("__source")) & F.col(id_col).eqNullSafe(F.col("__id"))
                  & (F.col("__words") == F.col("__size"))).select(*kept, "mix"))
