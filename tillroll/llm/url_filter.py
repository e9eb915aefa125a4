"""Allow and block rules for URLs, found through a blocked Bloom filter and an exact join.

A rule is a host with its subdomains and the start of a path. A URL has one key for
each suffix of its host and each start of its path that is as long as some rule's.
The keys of all rules fill a Bloom filter of 64-bit blocks, in which one block
answers for a key. Only keys that pass it are joined with the rules, and the join
removes the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import ascii_lower

#: Bits that a key sets in its block.
BITS = 4
#: The filter has 16 to 32 bits for each rule up to this many blocks (32 MB); beyond it, more keys pass to the join.
MOST_BLOCKS = 1 << 22


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host after the first ``://``, and the path up to ``?`` or ``#``; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^?#]*)", 1)
    return ascii_lower(F.regexp_extract(rest, r"(?s)\A([^/]*)", 1)), F.regexp_extract(rest, r"(?s)\A[^/]*(.*)\z", 1)


def _mask(keys: np.ndarray) -> np.ndarray:
    """The bits of each key within its block, taken from the upper half of its hash."""
    mask = np.zeros(len(keys), dtype=np.uint64)
    for i in range(BITS):
        mask |= np.uint64(1) << (keys >> np.uint64(40 + 6 * i) & np.uint64(63))
    return mask


def bloom_filter(keys: DataFrame, blocks: int) -> np.ndarray:
    """The filter of the hashes in ``keys.key``; blocks are filled on the executors."""
    def fill(key: pd.Series) -> pd.Series:
        return pd.Series(_mask(key.to_numpy().view(np.uint64)).view(np.int64))

    rows = (keys.select(F.pmod("key", F.lit(blocks)).alias("block"), F.pandas_udf(fill, "long")("key").alias("bits"))
            .groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas())
    table = np.zeros(blocks, dtype=np.int64)
    table[rows["block"].to_numpy(dtype=np.int64)] = rows["bits"]
    return table.view(np.uint64)


def apply_url_rules(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with a struct column ``judged``: ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest host and path
    win, a block before an allow. Without a fitting rule, ``rule`` is null and the
    verdict is ``default``. Rules with a null host, path or verdict fit nothing.
    Each distinct URL is judged once. A column ``judged`` of ``pages`` is replaced.
    """
    spark = pages.sparkSession
    rules = (rules.dropna(subset=["host", "path", "verdict"])
             .groupBy(ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"))
             .agg(F.max("verdict").alias("verdict")).persist())
    lengths = sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())
    blocks = min(MOST_BLOCKS, 1 << max(4, (rules.count() // 4).bit_length()))
    table = spark.sparkContext.broadcast(
        bloom_filter(rules.select(F.xxhash64("rule_host", "rule_path").alias("key")), blocks))
    rules.unpersist()

    def may_be_listed(key: pd.Series) -> pd.Series:
        keys = key.to_numpy()
        mask = _mask(keys.view(np.uint64))
        return pd.Series(table.value[np.mod(keys, blocks)] & mask == mask)

    host, path = host_and_path(F.col(url_col))
    kept = [F.col(c) for c in pages.columns if c != "judged"]
    located = pages.select(*kept, host.alias("__host"), path.alias("__path"))
    labels = F.split("__host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*map(F.lit, lengths)) if lengths else F.array().cast("array<int>"),
                      lambda n: n <= F.length("__path"))
    keys = (located.select("__host", "__path").distinct()
            .withColumn("rule_host", F.explode(suffixes)).withColumn("start", F.explode(starts))
            .withColumn("rule_path", F.substring(F.col("__path"), F.lit(1), F.col("start"))))
    hits = (keys.filter(F.pandas_udf(may_be_listed, "boolean")(F.xxhash64("rule_host", "rule_path")))
            .join(rules, ["rule_host", "rule_path"]))
    name = F.concat("rule_host", "rule_path")
    judged = (hits.groupBy(F.col("__host").alias("h"), F.col("__path").alias("p"))
              .agg(F.max(F.struct(F.length(name), F.col("verdict").alias("verdict"), name.alias("rule"))).alias("best")))
    return (located.join(judged, (F.col("__host") == F.col("h")) & (F.col("__path") == F.col("p")), "left")
            .select(*kept, F.struct(F.col("__host").alias("host"), F.col("__path").alias("path"),
                                    F.col("best.rule").alias("rule"),
                                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")).alias("judged")))
