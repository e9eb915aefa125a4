"""Token files: the ids of all documents, compressed by a grammar, readable from any position.

Ids are stored in shards in order of document id. In each shard, frequent pairs of
neighbouring ids are replaced by new symbols, again and again (Re-Pair). A shard keeps
its rules and how many ids each symbol expands to, so a reader finds the symbols
that cover a stretch of ids and expands no others.

A file is a Parquet file with one row for each shard:

* ``part``, ``before``   sorted part of the corpus, and the part's ids before this shard
* ``doc_ids``, ``counts`` each document's id and its number of ids, the end id included
* ``rules``              unsigned 32-bit pairs; rule i replaces symbol ``first_rule + i``
* ``spans``              unsigned 32-bit: how many ids each rule expands to
* ``body``               unsigned 32-bit symbols
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.shared import pieces

SCHEMA = ("part int, before long, doc_ids array<long>, counts array<long>, first_rule int, rules binary, "
          "spans binary, body binary")
#: Ids that close a shard; a shard ends with the document that reaches them.
SHARD_IDS = 1 << 20
#: A pair is replaced if it occurs this often in its shard, and rounds end when one shortens the body by less than GAIN.
FREQUENT, GAIN = 32, 0.03
#: Encoded chunks that a task keeps at most before it starts anew.
KNOWN_CHUNKS = 400_000


UNEVEN, BREAKS = re.compile(r"\s \S|\S \s|^\s|\s$|  "), re.compile(r"(?<=\S)(?= \S)")


def stretches_of(text: str) -> list[str]:
    """``text`` cut before each single blank between two other characters."""
    if UNEVEN.search(text):
        return BREAKS.split(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers.

    Before a single blank between two other characters the tokenizer always starts anew, so
    each stretch up to the next such blank has the same ids wherever it occurs and is encoded once.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def encode(self, documents: list[str]) -> list[bytes]:
        cut = [stretches_of(d) for d in documents]
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        new = list(set(chain.from_iterable(cut)) - self.known.keys())
        if new:
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4").tobytes()
            ends = (4 * np.cumsum(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(new)))).tolist()
            self.known.update(zip(new, (ids[a:b] for a, b in zip([0, *ends], ends))))
        return [b"".join(map(self.known.__getitem__, c)) for c in cut]


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rules, spans, body) of a shard's ids, which are all below ``first_rule``.

    Each round replaces all frequent pairs that cannot overlap: a symbol is then either the
    left or the right half of pairs, never both.
    """
    body, rules, spans = ids.astype(np.uint32), np.empty((0, 2), np.uint32), np.empty(0, np.uint32)
    while len(body) > 1:
        pairs = body[:-1].astype(np.uint64) << np.uint64(32) | body[1:]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True))
        counts = np.diff(edges, prepend=-1)
        often = np.flatnonzero(counts >= FREQUENT)
        often = often[np.argsort(-counts[often], kind="stable")]
        side: dict[int, int] = {}
        chosen = [p for p in ordered[edges[often]].tolist()
                  if p >> 32 != p & 0xFFFFFFFF and side.setdefault(p >> 32, 0) == 0 and side.setdefault(p & 0xFFFFFFFF, 1) == 1]
        if not chosen:
            break
        chosen = np.sort(np.array(chosen, dtype=np.uint64))
        left = np.zeros(first_rule + len(rules), dtype=bool)
        right = left.copy()
        left[chosen >> np.uint64(32)] = right[chosen & np.uint64(0xFFFFFFFF)] = True
        at = np.flatnonzero(left[body[:-1]] & right[body[1:]])
        rule = np.minimum(np.searchsorted(chosen, pairs[at]), len(chosen) - 1)
        hit = chosen[rule] == pairs[at]
        at, rule = at[hit], rule[hit]
        body[at] = first_rule + len(rules) + rule
        stay = np.ones(len(body), dtype=bool)
        stay[at + 1] = False
        body = body[stay]
        new = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        known = np.concatenate([np.ones(first_rule, np.uint32), spans])
        rules, spans = np.vstack([rules, new]), np.append(spans, known[new].sum(1, dtype=np.uint32))
        if len(at) < GAIN * len(pairs):
            break
    return rules, spans, body


class Shard:
    """Random access to the ids of one row of a token file."""

    def __init__(self, row: dict):
        self.first_rule = row["first_rule"]
        self.rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
        self.spans = np.concatenate([np.ones(self.first_rule, np.uint32), np.frombuffer(row["spans"], "<u4")])
        self.body = np.frombuffer(row["body"], "<u4")
        self.ends = np.cumsum(self.spans[self.body], dtype=np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``, counted within the shard."""
        if stop <= start:
            return np.empty(0, "<u4")
        first, last = np.searchsorted(self.ends, [start, stop - 1], "right")
        skipped = int(self.ends[first - 1]) if first else 0
        found = self.body[first:last + 1]
        while (found >= self.first_rule).any():
            nested = found >= self.first_rule
            at = np.arange(len(found)) + np.cumsum(nested) - nested
            wider = np.empty(len(found) + nested.sum(), "<u4")
            wider[at[~nested]] = found[~nested]
            pair = self.rules[found[nested] - self.first_rule]
            wider[at[nested]], wider[at[nested] + 1] = pair[:, 0], pair[:, 1]
            found = wider
        return found[start - skipped:stop - skipped].astype("<u4", copy=False)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encodes every text of ``docs``, appends ``end_id`` and writes token files in ascending order of id.

    ``tokenizer`` is the definition that the tokenizers library reads, as JSON text. A null text is
    empty and has the end id alone. Null ids come first; rows that repeat an id stay separate.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(sent.value), np.array([end_id], "<u4").tobytes()
        first_rule = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        doc_ids, encoded, part, before, held = [], [], 0, 0, 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            rules, spans, body = compress(ids, first_rule)
            row = (part, before, doc_ids, [len(e) // 4 for e in encoded], first_rule, rules.astype("<u4").tobytes(),
                   spans.astype("<u4").tobytes(), body.astype("<u4").tobytes())
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, arrow)], schema=arrow)

        for batch in pieces(batches, 4 << 20):
            for doc_id, number, ids in zip(batch["id"].to_pylist(), batch["part"].to_pylist(),
                                           encoder.encode([t or "" for t in batch["text"].to_pylist()])):
                part = number
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                held += len(encoded[-1]) // 4
                if held >= SHARD_IDS:
                    yield closed()
                    before, held, doc_ids, encoded = before + held, 0, [], []
        if encoded:
            yield closed()

    arrow = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                       ("counts", pa.list_(pa.int64())), ("first_rule", pa.int32()),
                       *((c, pa.binary()) for c in ("rules", "spans", "body"))])
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text").withColumn("part", F.spark_partition_id())
     .mapInArrow(pack, SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row for each document in the files: the id, ``start``, ``n_tokens`` and ``ids`` (little-endian, 32 bits each).

    ``start`` is the number of ids of all documents before it.
    """
    shards = spark.read.schema(SCHEMA).parquet(path)
    totals = sorted(map(tuple, shards.groupBy("part").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b))).collect()))
    starts = dict(zip([p for p, _ in totals], np.cumsum([0, *(n for _, n in totals)]).tolist()))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                shard, ends = Shard(row), np.cumsum(row["counts"])
                ids = shard.ids(0, int(ends[-1])).tobytes()
                begins = ends - row["counts"]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["before"] + starts[row["part"]]),
                                       pa.array(row["counts"], pa.int64()),
                                       pa.array([ids[4 * a:4 * b] for a, b in zip(begins, ends)], pa.binary())],
                                      [id_col, "start", "n_tokens", "ids"])

    return shards.mapInArrow(unpack, f"`{id_col}` long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> list[int]:
    """The corpus's ids from position ``start`` up to ``stop``; only shards that hold some are read in full."""
    shards = spark.read.schema(SCHEMA).parquet(path)
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    found, base = [], 0
    for part, total in sorted(map(tuple, shards.groupBy("part").agg(F.sum(size)).collect())):
        rows = shards.filter((F.col("part") == part) & (F.col("before") < stop - base) & (F.col("before") + size > start - base))
        for row in rows.orderBy("before").collect() if base < stop and base + total > start else []:
            at = base + row["before"]
            found += Shard(row.asDict()).ids(max(0, start - at), min(sum(row["counts"]), stop - at)).tolist()
        base += total
    return found
