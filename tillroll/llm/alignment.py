"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text into tokens that cover its bytes without gaps. Tokens of both are sorted by where they
start. The running maximum of their ends shows where both have come to an end at the same byte: there a group closes.
Within it, every two tokens that share bytes are linked. How often two ids are linked in the whole
corpus shows which ids of one vocabulary stand for which of the other.

Before a single blank between two other characters both tokenizers start anew. So a text is a line of stretches,
and each distinct stretch of a chunk of documents is encoded and aligned once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.shared import LARGE_ROWS, pieces, stored
from tillroll.llm.token_files import stretches_of

BLANK = "▁"
#: Stretches whose ids a task keeps at most before it starts anew.
KNOWN = 300_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
CHUNK = pa.schema([("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), *((c, pa.list_(pa.int64())) for c in COUNTS), ("digests", pa.list_(pa.string())),
                   ("lengths", pa.binary()), ("stretches", pa.binary()), ("widths", pa.binary()), ("links", pa.binary()),
                   ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def _letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Pair:
    """Ids and token bytes of stretches by a byte-level tokenizer (A) and a sentencepiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        letter = _letters()
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = self.a.get_vocab()
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            a_bytes[number] = bytes(letter[c] for c in token) if all(c in letter for c in token) else token.encode()
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode()
                   for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.bytes = a_bytes, b_bytes
        self.sizes = tuple(np.array([len(t) for t in side]) for side in self.bytes)
        self.names = tuple(list(map(str, range(len(side)))) for side in self.bytes)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def encode(self, stretches: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Both tokenizers' ids, 32 bits each, of stretches that begin with a blank; None where the tokens don't have the stretch's bytes."""
        if len(self.known) > KNOWN:
            self.known.clear()
        new = [s for s in stretches if s not in self.known]
        if new:
            found = self.a.encode(new, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(new)).tolist()
            other = self.b.encode([s[1:] for s in new], num_threads=1)
            sides = [(found.ids, counts), (list(chain.from_iterable(other)), list(map(len, other)))]
            del found, other
            whole = "".join(new).encode()
            same = all(b"".join(map(tokens.__getitem__, ids)) == whole for tokens, (ids, _) in zip(self.bytes, sides))
            packed = []
            for ids, counts in sides:
                flat, ends = np.array(ids, dtype=np.uint32).tobytes(), (4 * np.cumsum(counts)).tolist()
                packed.append([flat[i:j] for i, j in zip([0, *ends], ends)])
            self.known.update(zip(new, zip(*packed)))
            for s in () if same else new:
                if any(b"".join(tokens[i] for i in np.frombuffer(ids, np.uint32)) != s.encode() for tokens, ids in zip(self.bytes, self.known[s])):
                    self.known[s] = None
        return [self.known[s] for s in stretches]


@lru_cache(maxsize=1)
def loaded(definition: str, model: bytes) -> Pair:
    """The tokenizers, which all tasks of a worker process share."""
    return Pair(definition, model)


def align(start: np.ndarray, end: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(order, group, a, b): tokens by start, each one's group in that order, and the tokens of all links.

    ``side`` is 0 for tokens of A and 1 for those of B, and either side covers the same bytes without gaps or overlaps.
    """
    order = np.lexsort((side, start))
    reached = np.maximum.accumulate(end[order])
    group = np.cumsum(np.append(False, start[order][1:] >= reached[:-1])[:len(order)])
    a, b = order[side[order] == 0], order[side[order] == 1]
    first, last = np.searchsorted(end[b], start[a], "right"), np.searchsorted(start[b], end[a], "left")
    times = last - first
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return order, group, np.repeat(a, times), b[np.repeat(first, times) + within]


def align_chunk(pair: Pair, documents: list[str]) -> tuple:
    """The columns of ``CHUNK`` after ``ids`` for some documents."""
    cut = []
    for text in documents:
        first, *rest = stretches_of(text) if text and BLANK not in text else [None]
        cut.append([] if first is None else [" " + first, *rest])
    number = {s: i for i, s in enumerate(dict.fromkeys(chain.from_iterable(cut)))}
    encoded = pair.encode(list(number))
    missing = {s for s, e in zip(number, encoded) if e is None}
    cut = [[] if missing and not missing.isdisjoint(c) else c for c in cut]
    usable = [e or (b"", b"") for e in encoded]

    ids, start, side, owner = [], [], [], []
    for k in (0, 1):
        own = np.frombuffer(b"".join([e[k] for e in usable]), np.uint32).astype(np.int64)
        upto = np.cumsum(pair.sizes[k][own])
        ids.append(own)
        start.append(upto - pair.sizes[k][own])
        side.append(np.full(len(own), k))
        owner.append(np.repeat(np.arange(len(usable)), [len(e[k]) // 4 for e in usable]))
    ids, start, side, owner = map(np.concatenate, (ids, start, side, owner))
    size = np.where(side == 0, pair.sizes[0][np.where(side == 0, ids, 0)], pair.sizes[1][np.where(side == 1, ids, 0)])
    order, group, a, b = align(start, start + size, side)

    count = lambda values: np.bincount(values, minlength=len(usable))
    starts = np.append(True, np.diff(group) > 0)[:len(group)]
    counts = np.stack([count(owner[side == 0]), count(owner[side == 1]), count(owner[order][starts]), count(owner[a])])
    # Within its group a token of A comes before all of B.
    line = order[np.lexsort((side[order], group))]
    names = [pair.names[k][i] for k, i in zip(side[line].tolist(), ids[line].tolist())]
    turn = np.append(False, np.diff(side[line]) != 0)[:len(line)]
    marks = np.where(starts, ";", np.where(turn, "|", ",")).tolist()
    joined = list(chain.from_iterable(zip(marks, names)))
    ends = (2 * np.cumsum(counts[0] + counts[1])).tolist()
    written = ["".join(joined[i:j]) for i, j in zip([0, *ends], ends)]

    lengths = np.array([len(c) for c in cut], dtype=np.int64)
    stretches = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int32, lengths.sum())
    pairs, link = np.unique(ids[a] << 32 | ids[b], return_inverse=True)
    times = np.bincount(link, count(stretches)[owner[a]], len(pairs)).astype(np.int64)
    sums = _sums(counts[:, stretches], lengths)
    digests = [sha256("".join(map(written.__getitem__, stretches[i:j].tolist()))[1:].encode()).hexdigest() if j > i else ""
               for i, j in zip((np.cumsum(lengths) - lengths).tolist(), np.cumsum(lengths).tolist())]
    return (*sums, digests, lengths.tobytes(), stretches.tobytes(), counts[3].astype("<i4").tobytes(), link.astype("<i4").tobytes(), pairs, times)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of ``values`` along the last axis over runs of the given lengths, which may be 0."""
    total = np.concatenate([np.zeros((*values.shape[:-1], 1), np.int64), np.cumsum(values, axis=-1, dtype=np.int64)], axis=-1)
    upto = np.cumsum(lengths)
    return total[..., upto] - total[..., upto - lengths]


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: how its tokens by A and by B lie to each other.

    A is the byte-level tokenizer of ``definition`` (JSON text) over a blank and the text, B the sentencepiece ``model``, which adds
    that blank itself. Columns: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``, the links whose two ids are linked more often in the
    corpus than any other with that id of B (or as often); ``count_sum``, the sum of those counts over the links; and ``groups_sha256``,
    a digest of the groups written as ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty or not restored by either
    side's tokens have zeros and an empty digest, and don't count in the corpus. Repeated and null ids are kept. Other columns are not read.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((definition, model))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = loaded(*sent.value)
        for number, batch in enumerate(pieces(batches, 4 << 20)):
            row = (TaskContext.get().partitionId() << 32 | number, batch["id"].to_pylist(), *align_chunk(pair, batch["text"].to_pylist()))
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(row, CHUNK)], schema=CHUNK)

    chunks = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, "chunk long, ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digests array<string>, "
              "lengths binary, stretches binary, widths binary, links binary, pairs array<long>, times array<long>"), "aligned_chunks", LARGE_ROWS)
    seen = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "x")).select("chunk", "at", "x.pairs", "x.times")
    totals = seen.groupBy("pairs").agg(F.sum("times").alias("total"))
    # An id of B has a row for each id of A at most.
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy(F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF)))))
    counted = seen.join(totals, "pairs").select(F.col("chunk").alias("of"), "at", "total", "best")
    names = [id_col, *COUNTS, "n_best", "count_sum", "groups_sha256"]

    def finish(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        row = {c: chunk[c][0] for c in chunk.schema.names}
        lengths, stretches, widths, links = (np.frombuffer(row[c].as_py(), t) for c, t in (
            ("lengths", "<i8"), ("stretches", "<i4"), ("widths", "<i4"), ("links", "<i4")))
        values = np.zeros((2, len(row["pairs"])), np.int64)
        values[:, totals["at"].to_numpy()] = totals["best"].to_numpy(), totals["total"].to_numpy()
        sums = _sums(_sums(values[:, links], widths)[:, stretches], lengths)
        return pa.table([*(row[c].values for c in ("ids", *COUNTS)), *map(pa.array, sums), row["digests"].values], names)

    # One chunk at a time is in a task's memory, however many a partition has.
    return (chunks.drop("times").groupBy("chunk").cogroup(counted.groupBy("of"))
            .applyInArrow(finish, ", ".join(f"`{c}` {'string' if c == 'groups_sha256' else 'long'}" for c in names)))
