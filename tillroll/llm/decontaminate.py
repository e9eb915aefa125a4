"""Finds passages of a benchmark in documents by the q-gram lemma.

A text with at most k edits of an item of m characters shares at least
m - q + 1 - k*q of the item's q-grams with it, all near one diagonal: the difference
between a q-gram's position in the document and in the item. Shared q-grams are
counted in overlapping bands of diagonals. Only bands that reach the bound are
aligned, and the alignment within the band decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import numbered, pieces, texts

#: Q-grams of 8 bytes are compared as 64-bit numbers.
Q = 8
#: ASCII characters other than letters and digits separate words, whatever they are.
BETWEEN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Items longer than this many bytes are looked for in overlapping parts of this length.
PART = 400
#: Bytes of benchmark text that are broadcast at a time; a larger benchmark takes more passes.
BLOCK_BYTES = 4 << 20
#: Shared q-grams that are looked at together, and counters that bands share in a first count.
TOGETHER, COUNTERS = 1 << 22, 1 << 20


def normalized(text: bytes) -> bytes:
    return b" ".join(text.lower().translate(BETWEEN).split())


def qgrams(text: bytes) -> np.ndarray:
    return np.ndarray((max(0, len(text) - Q + 1),), "<u8", text, strides=(1,)) if len(text) >= Q else np.empty(0, "<u8")


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


@dataclass
class Index:
    """The distinct q-grams of some parts of items, sorted; those from ``first[i]`` up to ``first[i + 1]`` are gram i's places."""
    items: list[int]
    parts: list[bytes]
    budget: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    part: np.ndarray
    position: np.ndarray
    slots: np.ndarray

    @property
    def band(self) -> np.ndarray:
        """How many diagonals a band of each part has; an alignment within the budget stays in two neighbouring bands."""
        return self.budget + 1

    @property
    def bound(self) -> np.ndarray:
        """How many q-grams of each part a text within the budget shares at least."""
        return np.array([len(p) for p in self.parts]) - Q + 1 - self.budget * Q


def build_index(items: list[tuple[int, bytes]], edits: float) -> Index | None:
    """``edits`` is the allowed share of edits in a part's length, lowered where the q-gram bound would vanish."""
    cut = [(i, t[a:a + PART]) for i, t in items for a in (range(0, len(t) - PART // 2, PART // 2) if len(t) > PART else [0])
           if len(t) >= Q]
    if not cut:
        return None
    lengths = np.array([len(t) for _, t in cut])
    found = [qgrams(t) for _, t in cut]
    grams, part = np.concatenate(found), np.repeat(np.arange(len(cut)), [len(g) for g in found])
    position, order = np.concatenate([np.arange(len(g)) for g in found]), np.argsort(grams, kind="stable")
    slots = np.zeros(1 << 22, dtype=bool)
    slots[_slot(grams)] = True
    distinct, first = np.unique(grams[order], return_index=True)
    return Index([i for i, _ in cut], [t for _, t in cut], np.minimum((lengths * edits).astype(int), (lengths - Q) // Q),
                 distinct, np.append(first, len(grams)), part[order], position[order], slots)


def candidates(index: Index, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(part, first diagonal) of the pairs of neighbouring bands in ``text`` that share enough q-grams with a part.

    Bands are counted twice: first in counters that several bands may share, which never counts
    too few, then exactly for the few bands that can still reach their part's bound.
    """
    grams, band, bound = qgrams(text), index.band, index.bound
    at = np.flatnonzero(index.slots[_slot(grams)])
    gram = np.minimum(np.searchsorted(index.grams, grams[at]), len(index.grams) - 1)
    real = index.grams[gram] == grams[at]
    at, gram = at[real], gram[real]
    times = index.first[gram + 1] - index.first[gram]
    upto = np.cumsum(times)
    edges = np.unique(np.searchsorted(upto, np.arange(0, upto[-1] + TOGETHER, TOGETHER), "right")) if len(at) else []

    def bands() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for a, b in zip(edges, edges[1:]):
            n = times[a:b]
            place = np.repeat(index.first[gram[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            part = index.part[place]
            yield part, (np.repeat(at[a:b], n) - index.position[place] + PART) // band[part]

    counters = np.zeros(COUNTERS, dtype=np.int64)
    for part, number in bands():
        counters += np.bincount((part * 7919 + number) % COUNTERS, minlength=COUNTERS)
    most = counters + np.maximum(np.roll(counters, 1), np.roll(counters, -1))
    left = [np.empty(0, np.int64)]
    for part, number in bands():
        able = most[(part * 7919 + number) % COUNTERS] >= bound[part]
        left.append(part[able] << 40 | number[able])
    key, count = np.unique(np.concatenate(left), return_counts=True)
    if not len(key):
        return key, key

    def counted(keys: np.ndarray) -> np.ndarray:
        found = np.minimum(np.searchsorted(key, keys), len(key) - 1)
        return np.where(key[found] == keys, count[found], 0)

    here = np.unique(np.concatenate([key, key - 1]))
    part = (here + 1) >> 40
    enough = counted(here) + counted(here + 1) >= bound[part]
    part, here = part[enough], here[enough]
    return part, (here - (part << 40)) * band[part] - PART


def edits_in_bands(part: bytes, regions: np.ndarray) -> np.ndarray:
    """Fewest edits between ``part`` and a stretch of each region that stays in its band of diagonals.

    A region has ``len(part)`` characters more than the band has diagonals, less one.
    """
    band = regions.shape[1] - len(part) + 1
    steps = np.arange(band, dtype=np.int32)
    cost = np.zeros((len(regions), band), dtype=np.int32)
    for i, letter in enumerate(part):
        new = cost + (regions[:, i:i + band] != letter)
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(new - steps, axis=1) + steps
    return cost.min(axis=1)


def search(index: Index, documents: list[bytes]) -> list[tuple[int, int, int, float]]:
    """(document, item, edits, share of the part that is unchanged) for each document and item that match."""
    gap = PART + 2 * int(index.band.max())
    starts = np.cumsum([gap, *(len(d) + gap for d in documents)])
    text = b"\0" * gap + (b"\0" * gap).join(documents) + b"\0" * gap
    part, diagonal = candidates(index, text)
    letters, best = np.frombuffer(text, np.uint8), {}
    for p in np.unique(part):
        at = np.maximum(diagonal[part == p], 0)
        band = int(index.band[p])
        width = len(index.parts[p]) + 2 * band - 1
        for some in np.array_split(at, len(at) // 4096 + 1):
            edits = edits_in_bands(index.parts[p], letters[np.minimum(some[:, None] + np.arange(width), len(letters) - 1)])
            for a, e in zip(some[edits <= index.budget[p]], edits[edits <= index.budget[p]]):
                document = int(np.searchsorted(starts, a + band + len(index.parts[p]) // 2, "right")) - 1
                key = document, index.items[p]
                best[key] = min(best.get(key, (1 << 30, 0.0)), (int(e), 1 - e / len(index.parts[p])))
    return [(*k, *v) for k, v in best.items()]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, edits: float = 0.1, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item id, ``edits``, ``similarity``) for each document and benchmark item whose text it contains.

    Case, punctuation and white space do not count. The text may differ from the item in up
    to ``edits`` of the item's bytes. Of items over 400 bytes, a part of that length is
    enough. Items below 8 bytes match nothing, nor do null texts. Repeated rows of ``docs``
    are each reported. The benchmark is sent to the tasks in blocks of bounded size.
    """
    spark = docs.sparkSession
    items = (benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
             .dropna(subset=["text"]).distinct())
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    schema = f"`{id_col}` long, `{item_col}` long, edits int, similarity double"
    found = spark.createDataFrame([], schema)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = build_index([(r["item"], normalized(r["text"].encode())) for r in rows], edits)
        if index is None:
            continue
        sent = spark.sparkContext.broadcast(index)

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, 2 << 20):
                hits = search(sent.value, [normalized(t) for t in texts(batch["text"])])
                ids = batch["id"].take(pa.array([h[0] for h in hits], pa.int64()))
                yield pa.record_batch([ids, *(pa.array([h[i] for h in hits], t) for i, t in
                                              ((1, pa.int64()), (2, pa.int32()), (3, pa.float64())))],
                                      [id_col, item_col, "edits", "similarity"])

        found = found.union(source.mapInArrow(scan, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.1, **columns) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, each judged by its own text. ``columns`` are those of ``find_benchmark``."""
    rows = numbered(docs)
    hits = find_benchmark(rows, benchmark, edits, **columns | {"id_col": "__row"}).select("__row").distinct()
    return rows.join(hits, "__row", "left_anti").drop("__row")
