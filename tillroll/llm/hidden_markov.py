"""Language-model scores from a hidden Markov model trained on the corpus itself.

Latent states emit symbols. The most frequent words are symbols of their own; all
other words share symbols by their first and last letters, and within its symbol a word
has the smoothed share that the corpus gives it. So the states' tables have a fixed
size, while word counts cover the whole vocabulary. Baum-Welch rounds run over all
training documents: every partition adds up expected counts under the present model
and Spark sums them. The exact likelihood of a text comes from the scaled forward
recursion over all of it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import pieces, stored, texts

#: Words with a symbol of their own, symbols that other words share, and the symbol of a text's end.
OWN, SHARED = 16384, 4096
END = OWN + SHARED
SYMBOLS = END + 1
#: The most frequent words, whose counts every task holds (some 15 MB). Counts of all others are joined.
FREQUENT = 1 << 17
STATES = 8
#: Training cuts texts into windows of this many tokens, so that long and short ones fill the same arrays.
WINDOW = 256
#: Tokens that share one set of arrays.
BATCH = 1 << 18


def shape(word: bytes) -> int:
    """The symbol of a word that has none of its own."""
    return OWN + crc32(word[:2] + word[-2:]) % SHARED


@dataclass
class Model:
    start: np.ndarray     # (states,)
    move: np.ndarray      # (states, states)
    emit: np.ndarray      # (symbols + 1, states); the last row, all ones, stands for padding


def smoothed(start: np.ndarray, move: np.ndarray, emit: np.ndarray, share: np.ndarray) -> Model:
    """The model with the given expected counts; ``share`` is each symbol's part of all tokens and never zero."""
    emit = (emit + 100 * share[:, None]) / (emit.sum(0) + 100)
    return Model((start + 1) / (start + 1).sum(), (move + 1) / (move + 1).sum(1, keepdims=True),
                 np.vstack([emit, np.ones(emit.shape[1])]))


def windows(sequences: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Arrays of symbols by time and window, padded with ``SYMBOLS``."""
    cut = sorted((s[i:i + WINDOW] for s in sequences for i in range(0, len(s), WINDOW)), key=len)
    for first in range(0, len(cut), BATCH // WINDOW):
        group = cut[first:first + BATCH // WINDOW]
        padded = np.full((len(group[-1]), len(group)), SYMBOLS, dtype=np.int32)
        for i, s in enumerate(group):
            padded[:len(s), i] = s
        yield padded


def expected_counts(model: Model, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of the windows in ``symbols`` (time by window)."""
    steps, states = len(symbols), len(model.start)
    emit, move = model.emit.astype(np.float32), model.move.astype(np.float32)
    seen = emit[symbols]
    forward, scale = np.empty_like(seen), np.empty(symbols.shape, dtype=np.float32)
    now = model.start.astype(np.float32) * seen[0]
    for t in range(steps):
        if t:
            now = now @ move * seen[t]
        scale[t] = now.sum(1)
        now /= scale[t][:, None]
        forward[t] = now
    moves, behind = np.zeros((states, states)), np.ones_like(now)
    real = symbols < SYMBOLS
    for t in range(steps - 1, 0, -1):
        ahead = seen[t] * behind / scale[t][:, None]
        moves += (forward[t - 1] * real[t][:, None]).T @ ahead
        forward[t] *= behind
        behind = ahead @ move.T
    forward[0] *= behind
    emissions = np.stack([np.bincount(symbols.ravel(), forward[:, :, k].ravel(), SYMBOLS + 1)[:SYMBOLS]
                          for k in range(states)], axis=1)
    return forward[0].sum(0).astype(float), moves * model.move, emissions


def log_likelihood(model: Model, flat: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of each sequence of ``flat`` by the scaled forward recursion."""
    order = np.argsort(-lengths, kind="stable")
    starts, left = (np.cumsum(lengths) - lengths)[order], lengths[order]
    found = np.zeros(len(lengths))
    live = int((left > 0).sum())
    now = np.tile(model.start, (live, 1))
    for t in range(int(left[0]) if live else 0):
        live = int(np.searchsorted(-left, -t))
        now = (now[:live] @ model.move if t else now) * model.emit[flat[starts[:live] + t]]
        scale = now.sum(1)
        now /= scale[:, None]
        found[:live] += np.log(scale)
    return found[np.argsort(order)]


def count_words(docs: DataFrame) -> DataFrame:
    """(``word``, ``symbol`` by its shape, ``n``) over all of ``docs.text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def emptied() -> pa.RecordBatch:
            words = list(counts)
            batch = pa.record_batch([pa.array(words, pa.binary()), pa.array(map(shape, words), pa.int32()),
                                     pa.array(counts.values(), pa.int64())], ["word", "symbol", "n"])
            counts.clear()
            return batch

        for batch in pieces(batches):
            for text in texts(batch["text"]):
                counts.update(text.lower().split())
            if len(counts) > 1_000_000:
                yield emptied()
        yield emptied()

    return (docs.select("text").mapInArrow(count, "word binary, symbol int, n long")
            .groupBy("word").agg(F.first("symbol").alias("symbol"), F.sum("n").alias("n")))


def encode(docs: DataFrame, frequent: dict[bytes, int], counts: np.ndarray) -> DataFrame:
    """Symbols of each text, and what is known of its tokens without the counts of rare words.

    ``frequent`` numbers the frequent words and ``counts`` has their counts, and that of the end last.
    """
    sent = docs.sparkSession.sparkContext.broadcast((frequent, counts))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts = sent.value
        logs = np.log10(counts + 1.0)
        own_shape = np.fromiter(map(shape, frequent), np.int32, len(frequent))
        own_shape[:OWN] = np.arange(min(OWN, len(frequent)))
        for batch in pieces(batches):
            rows = []
            for text in texts(batch["text"]):
                words = text.lower().split()
                numbers = np.fromiter(map(frequent.get, words, repeat(-1)), np.int32, len(words))
                rare = [words[i] for i in np.flatnonzero(numbers < 0)]
                symbols = np.full(len(words) + 1, END, dtype=np.int32)
                symbols[:-1] = own_shape[numbers] if frequent else 0
                symbols[:-1][numbers < 0] = np.fromiter(map(shape, rare), np.int32, len(rare))
                known = numbers[numbers >= 0]
                rows.append((symbols.tobytes(), len(symbols), len(known) + int(counts[-1] > 0),
                             logs[known].sum() + logs[-1], logs[known[known >= OWN]].sum(), rare))
            columns = list(zip(*rows))
            yield pa.record_batch(
                [batch["place"], batch["id"], batch["held_out"], pa.array(columns[0], pa.binary()),
                 *(pa.array(c, t) for c, t in zip(columns[1:], (pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                                                                pa.list_(pa.binary()))))],
                ["place", "id", "held_out", "symbols", "n_tokens", "n_known", "logs", "inner_logs", "rare"])

    return docs.mapInArrow(scan, "place long, id long, held_out boolean, symbols binary, n_tokens long, n_known long, "
                                 "logs double, inner_logs double, rare array<binary>")


def frequent_words(words: DataFrame) -> list[tuple[bytes, int, int]]:
    """(word, symbol, n) of the most frequent words, ``FREQUENT`` at most, by falling ``n``.

    Counts fall in steps of about one in a hundred, and whole steps are taken. So no task sends words that aren't used.
    """
    step = F.floor(F.log2("n") * 64)
    left, least = FREQUENT, None
    for number, kinds in sorted(map(tuple, words.groupBy(step).count().collect()), reverse=True):
        if kinds > left:
            break
        left, least = left - kinds, number
    found = words.filter(step >= least).select("word", "symbol", "n").collect() if least is not None else []
    return sorted(((bytes(w), s, n) for w, s, n in found), key=lambda x: (-x[2], x[0]))


def train(encoded: DataFrame, share: np.ndarray, rounds: int = 3, first_documents: int = 2000, first_tokens: int = 2_000_000) -> Model:
    """Baum-Welch over ``encoded.symbols``.

    Random states settle on ``first_documents`` documents or ``first_tokens`` tokens at most; then each of ``rounds`` rounds
    counts over all documents.
    """
    rng = np.random.default_rng(0)
    draw = F.xxhash64("place")
    drawn = encoded.select(draw.alias("draw"), "n_tokens").orderBy("draw").limit(first_documents).collect()
    room = np.cumsum([r["n_tokens"] for r in drawn]) <= first_tokens
    last = max((r["draw"] for r, fits in zip(drawn, room) if fits), default=None)
    sample = encoded.filter(draw <= last).select("symbols").collect() if last is not None else []
    sequences = [np.frombuffer(r[0], np.int32) for r in sample]
    model = smoothed(np.ones(STATES), 50 * np.eye(STATES) + 1,
                     1e6 * share[:, None] * rng.lognormal(0, 0.5, (SYMBOLS, STATES)), share)
    for _ in range(20 if sequences else 0):
        parts = [expected_counts(model, w) for w in windows(sequences)]
        model = smoothed(*(sum(p[i] for p in parts) for i in range(3)), share)

    for _ in range(rounds):
        sent = encoded.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((SYMBOLS + 1 + STATES, STATES))
            for batch in pieces(batches):
                for w in windows([np.frombuffer(s, np.int32) for s in batch["symbols"].to_pylist()]):
                    start, move, emit = expected_counts(sent.value, w)
                    total += np.vstack([emit, start, move])
            rows = np.flatnonzero(total.any(1)).astype(np.int32)
            yield pa.record_batch([pa.array(rows), *map(pa.array, total[rows].T)], ["row", *names])

        names = [f"s{k}" for k in range(STATES)]
        sums = (encoded.select("symbols").mapInArrow(expect, f"row int, {', '.join(f'{n} double' for n in names)}")
                .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
        total = np.zeros((SYMBOLS + 1 + STATES, STATES))
        total[sums["row"].to_numpy(dtype=int)] = sums[names]
        model = smoothed(total[SYMBOLS], total[SYMBOLS + 1:], total[:SYMBOLS], share)
        sent.unpersist()
    return model


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                    rounds: int = 3) -> DataFrame:
    """Scores of every row of ``docs`` by a model of the rows where ``held_out`` is false.

    A to Z count as lower case; a text is its words and one end token. Columns: the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (by the hidden Markov model). A null text counts as empty; where ``held_out`` is
    null the row is used for training. Other columns are not read.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("place"), F.col(id_col).cast("long").alias("id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    words = stored(count_words(docs.filter("NOT held_out")), "words")
    ends = docs.filter("NOT held_out").count()
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = total + ends, kinds + (ends > 0)
    top = frequent_words(words)
    frequent = {word: i for i, (word, _, _) in enumerate(top)}
    counts = np.array([n for _, _, n in top] + [ends], dtype=np.int64)

    tokens, members = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
    for symbol, n, kind in words.groupBy("symbol").agg(F.sum("n"), F.count("*")).collect():
        tokens[symbol], members[symbol] = n, kind
    for i, (_, symbol, n) in enumerate(top[:OWN]):
        tokens[symbol] -= n
        members[symbol] -= 1
        tokens[i] = n
    tokens[END] = ends
    share = (tokens + 1) / (tokens + 1).sum()
    inner = np.where(np.arange(SYMBOLS) // OWN == 1, np.log10(tokens + members + 1), 0.0)
    inner[END] = 0

    encoded = stored(encode(docs, frequent, counts), "encoded")
    model = train(encoded.filter("NOT held_out"), share, rounds)
    sent = docs.sparkSession.sparkContext.broadcast((model, inner))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, inner = sent.value
        for batch in pieces(batches, 16 << 20):
            sequences = [np.frombuffer(s, np.int32) for s in batch["symbols"].to_pylist()]
            flat, lengths = np.concatenate(sequences), np.array([len(s) for s in sequences])
            within = np.add.reduceat(inner[flat], np.cumsum(lengths) - lengths)
            yield pa.record_batch([*(batch[c] for c in keep),
                                   pa.array(log_likelihood(model, flat, lengths) / np.log(10) - within)], [*keep, "path"])

    keep = ["place", "id", "held_out", "n_tokens", "n_known", "logs", "inner_logs"]
    scored = encoded.select(*keep, "symbols").mapInArrow(
        score, "place long, id long, held_out boolean, n_tokens long, n_known long, logs double, inner_logs double, path double")
    rare = (encoded.select("place", F.explode("rare").alias("word")).join(words.select("word", "n"), "word")
            .groupBy(F.col("place").alias("at")).agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count("*").alias("rare_known")))
    rare_logs, rare_known = F.coalesce("rare_logs", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    return scored.join(rare, F.col("place") == F.col("at"), "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + rare_known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("path") + F.col("inner_logs") + rare_logs).alias("score"))
