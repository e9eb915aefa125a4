"""Placement of documents in shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns claiming their next free slot until the table is full,
so each holds the same number of slots to within one. A document's key hashes to
a slot. When a shard is added or removed, most slots keep their shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: Sequence[str], slots: int = 65537) -> np.ndarray:
    """The position in ``shards`` of the shard that owns each of ``slots`` slots."""
    if not is_prime(slots) or len(shards) > slots:
        raise ValueError("slots is a prime number that is not below the number of shards")
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards are distinct names, one at least")
    owner = np.full(slots, -1, dtype=np.int32)
    offset = [xxhash.xxh64_intdigest(name.encode(), 1) % slots for name in shards]
    skip = [xxhash.xxh64_intdigest(name.encode(), 2) % (slots - 1) + 1 for name in shards]
    turn = [0] * len(shards)
    for claimed in range(slots):
        shard = claimed % len(shards)
        while owner[slot := (offset[shard] + turn[shard] * skip[shard]) % slots] >= 0:
            turn[shard] += 1
        owner[slot] = shard
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str], id_col: str = "doc_id", text_col: str = "text",
                  slots: int = 65537, shard_col: str = "shard") -> DataFrame:
    """``docs`` with the name of each row's shard in ``shard_col``, which replaces a column of that name.

    The id decides the slot, so repeated ids share a shard; rows without an id are
    spread by their text. The table of ``slots`` short rows is broadcast; its size
    does not depend on the documents.
    """
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots).tolist())],
        "__slot int, __shard string")
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    kept = [c for c in docs.columns if c != shard_col]
    return (docs.withColumn("__slot", F.pmod(key, F.lit(slots)).cast("int"))
            .join(F.broadcast(table), "__slot").select(*kept, F.col("__shard").alias(shard_col)))


def write_shards(docs: DataFrame, path: str, shards: Sequence[str], **options) -> None:
    """Writes ``docs`` to one Parquet folder for each shard, ``path/shard=NAME``."""
    assign_shards(docs, shards, **options).write.partitionBy(options.get("shard_col", "shard")).parquet(path)
