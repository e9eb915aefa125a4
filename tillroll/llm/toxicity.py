"""Toxicity of documents by a small recurrent network with attention pooling.

A word enters as two vectors: its own, for words known from training texts, and the
mean over its letter triples, which any word has. Two gated recurrent layers read a
window of words from either end, attention pools their states and a logistic unit
scores the window. Windows overlap by half and cover the whole text; a document's
score is that of its most toxic window.

Labels belong to documents. Training therefore alternates between finding each
document's highest window and fitting the network to those windows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import pieces, texts

WINDOW, STEP = 64, 32
WIDTH, HIDDEN, TRIPLES = 4, 8, 4096
#: Words that a fixed number of training texts share get a vector of their own.
SHARED_BY = 3
#: Windows that share one set of arrays.
BATCH = 256
#: Training documents whose windows are looked at together.
TOGETHER = 32
#: How strongly the vectors of words and triples are held to their first values. Those of single words hardly move, so that labels
#: aren't learnt by heart; what a word means is learnt from its letters, the more freely the more documents there are.
HOLD_WORDS, HOLD_TRIPLES = 30.0, 100.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all letter triples of ``words``, whose ends count as letters, and where each word's begin."""
    text = np.frombuffer(b" " + b"  ".join(words) + b"  ", np.uint8).astype(np.uint32)
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + 2 * np.repeat(np.arange(len(words)), lengths)
    return (text[at] * 65599 + text[at + 1] * 257 + text[at + 2]) * np.uint32(2654435761) >> 20, starts


class Network:
    """Weights by name, a forward pass and gradients."""

    def __init__(self, known: dict[bytes, int]):
        rng = np.random.default_rng(0)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.known = known
        self.weights = {"words": draw(len(known) + 1, WIDTH) / 10, "triples": draw(TRIPLES, WIDTH) / 10, "enter": draw(2 * WIDTH, 6 * HIDDEN),
                        "bias": np.zeros(6 * HIDDEN, np.float32), "ahead": draw(HIDDEN, 3 * HIDDEN),
                        "back": draw(HIDDEN, 3 * HIDDEN), "focus": draw(2 * HIDDEN), "out": draw(2 * HIDDEN),
                        "level": np.full(1, -1, np.float32)}

    def inputs(self, words: list[bytes]) -> tuple[np.ndarray, tuple]:
        """The gates' input of each word and of padding, which keeps a state as it is."""
        numbers = np.fromiter((self.known.get(w, 0) for w in words), np.int64, len(words))
        parts, starts = triples(words)
        lengths = np.diff(np.append(starts, len(parts)))[:, None]
        letters = np.add.reduceat(self.weights["triples"][parts], starts) / lengths
        x = np.hstack([self.weights["words"][numbers], letters])
        padding = np.zeros((1, 6 * HIDDEN), np.float32)
        padding[0, :HIDDEN] = padding[0, 3 * HIDDEN:4 * HIDDEN] = 30
        return np.vstack([x @ self.weights["enter"] + self.weights["bias"], padding]).astype(np.float32), (numbers, parts, lengths, x)

    def read(self, gates: np.ndarray, name: str) -> tuple[np.ndarray, list]:
        """States of one layer over time, and what its gradient needs."""
        state, states, kept = np.zeros((gates.shape[1], HIDDEN), np.float32), np.empty((*gates.shape[:2], HIDDEN), np.float32), []
        for t, gate in enumerate(gates):
            own = state @ self.weights[name]
            both = sigmoid(gate[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            stay, reset = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(gate[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            kept.append((state, stay, reset, new, own[:, 2 * HIDDEN:]))
            state = states[t] = new + stay * (state - new)
        return states, kept

    def forward(self, table: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log odds of each window of row numbers of ``table`` (time by window)."""
        gates = table[windows]
        ahead, kept = self.read(gates[..., :3 * HIDDEN], "ahead")
        back, kept_back = self.read(gates[::-1, :, 3 * HIDDEN:], "back")
        states = np.concatenate([ahead, back[::-1]], axis=2)
        focus = np.where(windows == len(table) - 1, -1e9, states @ self.weights["focus"])
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = np.einsum("tb,tbh->bh", focus, states)
        return pooled @ self.weights["out"] + self.weights["level"][0], (states, focus, pooled, kept, kept_back)

    def _back(self, slope: np.ndarray, kept: list, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the gates' inputs and of the layer's own weights."""
        gates, own_slope, carried = np.empty((*slope.shape[:2], 3 * HIDDEN), np.float32), 0, 0
        for t in range(len(slope) - 1, -1, -1):
            state, stay, reset, new, own = kept[t]
            here = slope[t] + carried
            to_new = here * (1 - stay) * (1 - new ** 2)
            to_stay, to_reset = here * (state - new) * stay * (1 - stay), to_new * own * reset * (1 - reset)
            gates[t] = np.hstack([to_stay, to_reset, to_new])
            to_own = np.hstack([to_stay, to_reset, to_new * reset])
            own_slope = own_slope + state.T @ to_own
            carried = here * stay + to_own @ self.weights[name].T
        return gates, own_slope

    def slopes(self, words: list[bytes], windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w = self.weights
        table, (numbers, parts, lengths, x) = self.inputs(words)
        odds, (states, focus, pooled, kept, kept_back) = self.forward(table, windows)
        off = ((sigmoid(odds) - labels) / len(labels)).astype(np.float32)
        to_pooled = off[:, None] * w["out"]
        to_focus = np.einsum("tbh,bh->tb", states, to_pooled)
        to_focus = focus * (to_focus - (focus * to_focus).sum(0))
        to_states = focus[..., None] * to_pooled + to_focus[..., None] * w["focus"]
        ahead, to_ahead = self._back(to_states[..., :HIDDEN], kept, "ahead")
        back, to_back = self._back(to_states[::-1, :, HIDDEN:], kept_back, "back")
        gates = np.concatenate([ahead, back[::-1]], axis=2).reshape(-1, 6 * HIDDEN)
        by_word = np.stack([np.bincount(windows.ravel(), g, len(table))[:-1] for g in gates.T], axis=1)
        to_x = by_word @ w["enter"].T
        to_words, to_triples = np.zeros_like(w["words"]), np.zeros_like(w["triples"])
        np.add.at(to_words, numbers, to_x[:, :WIDTH])
        to_words[0] = 0
        np.add.at(to_triples, parts, np.repeat(to_x[:, WIDTH:] / lengths, lengths[:, 0], axis=0))
        return {"words": to_words, "triples": to_triples, "enter": x.T @ by_word, "bias": by_word.sum(0), "ahead": to_ahead,
                "back": to_back, "focus": np.einsum("tb,tbh->h", to_focus, states), "out": off @ pooled,
                "level": off.sum(keepdims=True)}


def cut(documents: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, all overlapping windows as word numbers (window by time, padded) and each window's document."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    split = [np.fromiter(map(number.__getitem__, d.lower().split()), np.int32) for d in documents]
    number.default_factory = None  # it refers to the dictionary, which would otherwise outlive this call
    lengths = np.array([len(words) for words in split], dtype=np.int32)
    flat = np.concatenate([*split, np.full(WINDOW, len(number), dtype=np.int32)])
    times = np.where(lengths > 0, np.maximum(1, -(-(lengths - WINDOW) // STEP) + 1), 0)
    owner = np.repeat(np.arange(len(split)), times)
    begin = ((np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)) * STEP).astype(np.int32)
    first = (np.cumsum(lengths) - lengths)[owner].astype(np.int32)
    windows = flat[np.minimum((first + begin)[:, None] + np.arange(WINDOW, dtype=np.int32), len(flat) - 1)]
    windows[(lengths[owner] - begin)[:, None] <= np.arange(WINDOW)] = len(number)
    return list(number), windows, owner


def highest(network: Network, documents: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Log odds of each document's highest window (without words: those of the ``level`` alone), and that window's words."""
    words, windows, owner = cut(documents)
    best, found = np.full(len(documents), network.weights["level"][0], np.float64), [b""] * len(documents)
    if words:
        table, _ = network.inputs(words)
        odds = np.concatenate([network.forward(table, windows[i:i + BATCH].T)[0] for i in range(0, len(windows), BATCH)])
        order = np.lexsort((odds, owner))
        last = order[np.append(np.diff(owner[order]) > 0, True)]
        best[owner[last]] = odds[last]
        for document, window in zip(owner[last].tolist(), windows[last]):
            found[document] = b" ".join(words[i] for i in window[window < len(words)])
    return best, found


def shared_words(documents: list[bytes]) -> list[bytes]:
    """Words that enough documents share."""
    counts: Counter[bytes] = Counter()
    for text in documents:
        counts.update(set(text.lower().split()))
    return sorted(w for w, n in counts.items() if n >= SHARED_BY)


def train(documents: list[bytes], labels: np.ndarray, rounds: int = 5) -> Network:
    """A network fitted to the highest windows of the labelled ``documents``, found anew in each round."""
    network = Network({w: i + 1 for i, w in enumerate(shared_words(documents))})
    rng = np.random.default_rng(0)
    first = {k: v.copy() for k, v in network.weights.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in first.items()} for _ in range(2))
    hold, step = {"words": HOLD_WORDS, "triples": HOLD_TRIPLES / max(1, len(documents))}, 0
    for turn in range(rounds if len(documents) else 0):
        found = [w for i in range(0, len(documents), TOGETHER) for w in highest(network, documents[i:i + TOGETHER])[1]]
        words, windows, owner = cut(found)
        usable = np.arange(len(windows))
        for _ in range(max(2, 2000 // max(1, len(usable)))):
            rng.shuffle(usable)
            for some in np.array_split(usable, len(usable) // 128 + 1):
                if not len(some):
                    continue
                numbers, local = np.unique(windows[some], return_inverse=True)
                local = local.reshape(len(some), WINDOW).T
                own = [words[i] for i in numbers if i < len(words)]
                step += 1
                for k, g in network.slopes(own, np.minimum(local, len(own)), labels[owner[some]]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-5)
                    change = change + hold.get(k, 0) * (network.weights[k] - first[k])
                    network.weights[k] -= (0.01 * (1 - turn / rounds) * change).astype(np.float32)
    return network


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample: int = 3000, hash_col: str | None = None) -> DataFrame:
    """``docs`` with ``toxicity`` between 0 and 1, which replaces a column of that name.

    The network learns from ``labelled`` (text and a 0 or 1 label), from ``sample`` of its texts
    at most, picked by a hash of the text; copies with the same label count once.
    ``hash_col`` names a column of ``labelled`` with that hash (xxhash64), if it has one: where
    ``labelled`` is a join, texts outside the sample then don't take part in it. Every word of every document is scored. Null and
    empty texts get the network's base rate. Rows without a label teach nothing. Null and
    repeated ids are scored like others. Without labels every score is the same.
    """
    known = (labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"),
                             (F.col(hash_col) if hash_col else F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))).alias("hash"))
             .filter("label IN (0, 1)"))
    # Only places are compared at first: the lowest of every partition come to the driver, and texts would fill it.
    places = known.select("hash", "label").distinct().orderBy("hash", "label").limit(sample).collect()
    pairs = []
    if places:
        last, label = places[-1]
        chosen = known.filter(F.col("hash") <= last).filter((F.col("hash") < last) | (F.col("label") <= label))
        pairs = [(r["text"].encode(), r["label"]) for r in chosen.distinct().orderBy("hash", "label", "text").collect()]
    network = train([t for t, _ in pairs], np.array([k for _, k in pairs], dtype=np.float32))
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 2 << 20):
            found = sigmoid(highest(sent.value, texts(batch["__text"]))[0])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(found)], schema=to_arrow(batch))

    def to_arrow(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([*(batch.schema.field(c) for c in kept), pa.field("toxicity", pa.float64())])

    kept = [c for c in docs.columns if c != "toxicity"]
    schema = docs.select(*kept).schema.add("toxicity", "double")
    return docs.select(*kept, F.col(text_col).alias("__text")).mapInArrow(score, schema)
