"""Groups of documents with equal text, found by merging sorted digest runs in a tree.

Every document becomes a short record: a 64-bit digest to sort by, the SHA-256 of
the text to verify equality, and its identifier. Records are dealt into numbered
runs. In each round the runs whose numbers differ only in the next few bits meet
and are merged, keeping for each verified text the smallest identifier and the
number of copies, until one run is left. The winners then travel down the same
tree to the documents. A text that a third of all documents share has one record
for each run, so no key gathers its copies in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import ascii_lower, stored

TEXT = ["digest", "proof"]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     rounds: int = 2) -> DataFrame:
    """One row for each row of ``docs``: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A to Z; null counts as
    empty. ``keep`` says whether the document with the ``smallest`` or the ``largest``
    integer id stays. A null id loses against any other. Of rows that repeat an id
    and a text, one is kept. Other columns of ``docs`` are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    spark = docs.sparkSession
    bits = max(1, math.ceil(math.log2(max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))) / rounds))
    number = F.col("id") if keep == "smallest" else F.bitwise_not(F.col("id"))
    digests = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), ascii_lower(F.col(text_col)).alias("text"))
        .select("id", F.xxhash64("text").alias("digest"), F.unhex(F.sha2("text", 256)).alias("proof"))
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("first", F.struct(F.col("id").isNull().alias("without"), number.alias("number"), "place"))
        .withColumn("run", F.pmod(F.xxhash64("place"), F.lit(1 << bits * rounds)).cast("int")), "digests")

    merged = digests.groupBy("run", *TEXT).agg(F.min("first").alias("first"), F.count("*").alias("copies"))
    levels = [stored(merged.sortWithinPartitions("run", *TEXT), "digest_runs")]
    for _ in range(rounds):
        merged = (levels[-1].groupBy(F.shiftright("run", bits).alias("run"), *TEXT)
                  .agg(F.min("first").alias("first"), F.sum("copies").alias("copies")))
        levels.append(stored(merged.sortWithinPartitions("run", *TEXT), "digest_runs"))

    winners = levels.pop().filter("copies > 1")
    while levels:
        above = winners.withColumnRenamed("run", "above")
        below = levels.pop().select("run", F.shiftright("run", bits).alias("above"), *TEXT)
        winners = below.join(above, ["above", *TEXT]).drop("above")
    winners = winners.select("run", *TEXT, F.col("first").alias("best"), "copies")

    best = F.coalesce("best", "first")
    best_id = F.when(~best["without"], best["number"] if keep == "smallest" else F.bitwise_not(best["number"]))
    return digests.join(winners, ["run", *TEXT], "left").select(
        F.col("id").alias(id_col), best_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
        (best["place"] == F.col("place")).alias("kept"), F.lower(F.hex("proof")).alias("text_sha256"))
