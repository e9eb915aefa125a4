"""Near-duplicate groups by SimHash fingerprints that share blocks.

A fingerprint has 64 bits, each the majority over the hashes of a text's shingles.
It is split into blocks. Two fingerprints that differ in few bits agree in all but
as many blocks, so they meet under one of the keys made of the remaining blocks.
A join on the keys finds them and the Hamming distance verifies them.

Where very many fingerprints share a key, pairs would grow with the square of the
group. Those fingerprints meet at midpoints instead: two of them differ in at most
2r bits exactly if some 64-bit value differs from either in at most r bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.shared import numbered, pieces, stored, texts

SEED = 42
#: The 8 bits of each byte value.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, words: int = 4) -> int:
    """The SimHash of a UTF-8 text's shingles of ``words`` words, A to Z in lower case; 0 without words.

    Repeated shingles count each time. A text of fewer words is one shingle.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    first = ends[words - 1:].tolist() or [len(line)]
    starts = [0, *(ends[:len(first) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, first)], dtype=np.uint64)
    values = hashes.view(np.uint8).reshape(-1, 8).astype(np.int64) + np.arange(8) * 256
    counts = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``fingerprint`` as a signed 64-bit number) for each row of ``docs``; a null text counts as empty."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            prints = np.array([fingerprint(t, words) for t in texts(batch["text"])], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, "id long, fingerprint long"))


def _block_masks(prints: int, distance: int) -> list[int]:
    """Masks of the bits that close fingerprints may share; enough bits that chance seldom fills a key."""
    blocks = distance + 1
    while blocks < 12 and prints > 1 << 64 * (blocks - distance) // blocks - 2:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - distance)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_fingerprints(prints: DataFrame, distance: int = 4, crowd: int = 64) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``prints.fingerprint`` that differ in at most ``distance`` bits.

    ``distance`` is even. Keys of more than ``crowd`` fingerprints use midpoints; that
    changes the work, not the groups that the links connect.
    """
    if distance < 0 or distance % 2:
        raise ValueError("distance is an even number")
    masks = F.array(*(F.lit(_signed(m)) for m in _block_masks(prints.count(), distance)))
    keys = (prints.select("fingerprint", F.posexplode(masks).alias("blocks", "mask"))
            .select("fingerprint", "blocks", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")))
    shared = stored(keys.groupBy("blocks", "bits").agg(F.count("*").alias("members")).filter("members > 1"), "simhash_keys")
    met = stored(keys.join(shared, ["blocks", "bits"]), "simhash_blocks")

    few = met.filter(F.col("members") <= crowd)
    pairs = (few.select("blocks", "bits", F.col("fingerprint").alias("a"))
             .join(few.select("blocks", "bits", F.col("fingerprint").alias("b")), ["blocks", "bits"])
             .filter((F.col("b") < F.col("a")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))

    flips = [sum(1 << i for i in chosen) for n in range(distance // 2 + 1) for chosen in combinations(range(64), n)]
    points = (met.filter(F.col("members") > crowd).select(F.col("fingerprint").alias("a")).distinct()
              .withColumn("flip", F.explode(F.array(*(F.lit(_signed(f)) for f in flips))))
              .select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("point")))
    middle = points.withColumn("b", F.min("a").over(Window.partitionBy("point"))).filter("a != b").select("a", "b")
    return pairs.union(middle).distinct()


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: the id, ``fingerprint`` as 16 hex digits and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits.
    ``component_id`` is the smallest id that can be reached over links. Texts without words
    have fingerprint zero and are linked like others. Null ids are never the smallest; a group
    of rows without any id has a null ``component_id``. Other columns are not read.
    """
    found = stored(fingerprints(docs, words, id_col, text_col), "fingerprints")
    prints = stored(found.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct_fingerprints")
    roots = connected_components(close_fingerprints(prints, distance))
    grouped = (prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    components = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = stored(grouped.join(components, "root").select("fingerprint", "component_id"), "components")
    return found.join(of_print, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest id. A row without an id stays only if its group has none."""
    rows = numbered(docs)
    groups = near_duplicates(rows, words, distance, "__row", text_col).join(rows.select("__row", F.col(id_col).alias("id")), "__row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("without"), "id", "__row")).alias("first"))
    return rows.join(first.select(F.col("first.__row").alias("__row")), "__row", "left_semi").drop("__row")
