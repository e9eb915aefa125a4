"""Repeated passages: every byte that an earlier string of a given length covers as well.

A string of ``LENGTH`` bytes is a repeat if it also starts earlier in the corpus. Sorting all
suffixes would bring equal strings together, but has the corpus many times over. So suffixes start at
*anchors*: of the places in a string where a gram fits, the one whose first bytes hash lowest. Equal strings have
the same anchor, so they meet when the suffixes that start there are sorted.

Of documents with the same text only the first takes part; the others repeat as a whole.

1. Anchors whose gram occurs once in the corpus can't lie in a repeat and are left out.
2. The other suffixes, with the bytes before them that their strings take in, are range-partitioned by
   their leading bytes. Spark samples the splitters. A frequent beginning fills several buckets.
3. Each bucket is sorted by multikey quicksort. Of equal neighbours all but the earliest are repeats.
4. What begins like a bucket's first or last suffix may go on in the next bucket. The first of
   each of its strings is compared across all buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import pieces, texts

LENGTH, GRAM = 100, 24
#: Bits of a place within a block. A place and the hash of what begins there share 32 bits.
PLACE = 17
BLOCK = (1 << PLACE) - 256
#: A row's number among those with its hash and a byte of its text share a number.
ROW = 40
MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(text: bytes, n: int) -> np.ndarray:
    """The 8 bytes from each of the first ``n`` places of ``text`` as numbers."""
    return np.ndarray((n,), "<u8", text, strides=(1,))


def anchors(documents: list[bytes], length: int = LENGTH) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined documents, and for each run of strings that share an anchor: document, anchor, first string and end.

    Places are those in the joined text. Of equal hashes the leftmost counts.
    """
    text, width = b"".join(documents), length - GRAM + 1
    ends = np.cumsum([0, *map(len, documents)])
    strings = max(0, len(text) - length + 1)
    usable = np.ones(strings + 1, bool)
    for end in ends.tolist():
        usable[max(0, end - length + 1):end] = False
    low = np.zeros(strings, np.int64)
    for start in range(0, strings, BLOCK):
        n = min(BLOCK, strings - start)
        some = (_words(text[start:start + n + width + 6], n + width - 1) * MIX >> np.uint64(32 + PLACE)).astype(np.uint32)
        some = some << np.uint32(PLACE) | np.arange(n + width - 1, dtype=np.uint32)
        span = 1
        while 2 * span <= width:
            some, span = np.minimum(some[:-span], some[span:]), 2 * span
        some = np.minimum(some[:n], some[width - span:width - span + n]) & np.uint32((1 << PLACE) - 1)
        low[start:start + n] = some + np.int64(start)
    edges = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (usable[1:strings] != usable[:strings - 1]))[:strings])
    stops = np.append(edges[1:], strings)[:len(edges)]
    real = usable[edges]
    first = edges[real]
    return text, np.searchsorted(ends, first, "right") - 1, low[first], first, stops[real]


def _grams(text: bytes, at: np.ndarray) -> np.ndarray:
    """A hash of the gram at each anchor."""
    words, found = _words(text, len(text) - 7), np.zeros(len(at), np.uint64)
    for i in range(0, GRAM, 8):
        found = (found ^ words[at + i]) * MIX
        found ^= found >> np.uint64(29)
    return found


def multikey_quicksort(symbols: Iterable[np.ndarray], group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, class) of strings within each ``group``; equal strings share a class. ``symbols`` has an array for each place in a string.

    Strings are sorted by one symbol. Those that are alone with theirs are done; each set of equals goes on
    with the next symbol.
    """
    order = np.argsort(group)
    edge = np.append(True, group[order[1:]] != group[order[:-1]])[:len(order)]
    for symbol in symbols:
        alone = edge & np.append(edge[1:], True)
        left = np.flatnonzero(~alone)
        if not len(left):
            break
        rows, sets, key = order[left], np.cumsum(edge[left]), symbol[order[left]]
        if ((key[1:] != key[:-1]) & (sets[1:] == sets[:-1])).any():
            by = np.lexsort((key, sets))
            order[left], key = rows[by], key[by]
            edge[left[1:]] |= key[1:] != key[:-1]
    return order, np.cumsum(edge) - 1


def _later_equals(order: np.ndarray, classes: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Whether each string has an equal of lower ``age``."""
    later = np.zeros(len(order), bool)
    if len(order):
        starts = np.flatnonzero(np.diff(classes, prepend=-1))
        least = np.minimum.reduceat(age[order], starts)
        later[order] = age[order] > least[classes]
    return later


def compare(lead: np.ndarray, shift: np.ndarray, age: np.ndarray, parts: list[bytes],
            length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of one bucket that repeat an earlier one of it, and those that other buckets may know.

    ``parts`` are suffixes with what stands before them: ``lead`` has the first bytes from the anchor on, which
    is ``shift`` bytes into the part. Returns (part, place) of the repeats in the first array, and of strings that are
    new here but begin like the bucket's first or last suffix in the second; the third says which parts
    repeat as a whole.
    """
    sizes = np.array([len(p) for p in parts])
    wide = -(-int(sizes.max()) // 8) * 8
    flat = b"".join(p.ljust(wide, b"\0") for p in parts) + bytes(8)
    symbols = np.frombuffer(flat, ">u8", len(parts) * wide // 8).reshape(len(parts), -1).astype(np.uint64)
    order, classes = multikey_quicksort(symbols.T, shift * 512 + sizes)
    whole = _later_equals(order, classes, age)

    # What is left are different suffixes. Their strings can only be equal where the gram and place of the anchor are.
    rest = np.flatnonzero(~whole)
    _, gram = np.unique(_grams(flat, rest * wide + shift[rest]), return_inverse=True)
    edge = (lead[rest] == lead[0]) | (lead[rest] == lead[-1])
    some = (np.bincount(gram)[gram] > 1) | edge
    rest, gram = rest[some], gram[some]
    counts = sizes[rest] - length + 1
    part = np.repeat(rest, counts)
    place = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = part * wide + place
    words = np.ndarray((len(flat) - 7,), "<u8", flat, strides=(1,))
    # Neighbours agree around their anchor, so the outer symbols come first.
    outer = sorted([*range(0, length - 7, 8), length - 8], key=lambda i: min(i, length - 8 - i))
    order, classes = multikey_quicksort((words[begin + i] for i in outer), np.repeat(gram, counts) * 512 + shift[part] - place)
    later = _later_equals(order, classes, age[part] << 9 | place)
    open_ = ~later & ((lead[part] == lead[0]) | (lead[part] == lead[-1]))
    return np.stack([part[later], place[later]]), np.stack([part[open_], place[open_]]), whole


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A row for each anchor: the hash of its gram, whether that is known to repeat, and where it is.

    Of grams that repeat within a batch only one row has the hash, so a frequent gram doesn't gather its rows.
    """
    for batch in pieces(batches):
        documents = texts(batch["text"])
        text, row, at, _, _ = anchors(documents, length)
        key = _grams(text, at)
        order = np.argsort(key, kind="stable")
        new = np.append(True, key[order[1:]] != key[order[:-1]])[:len(key)]
        known, copied = np.empty(len(key), bool), np.empty(len(key), bool)
        known[order], copied[order] = ~(new & np.append(new[1:], True)[:len(key)]), ~new
        place = batch["place"].take(pa.array(row))
        own = np.where(copied, place.to_numpy(), key.view(np.int64))
        spot = batch["spot"].to_numpy()[row] + at - np.cumsum([0, *map(len, documents)])[row]
        yield pa.record_batch([pa.array(own), pa.array(known), place, pa.array(spot)], ["key", "known", "place", "spot"])


def _suffix_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The suffixes at the listed anchors. Strings between two anchors that repeat within a batch are sent once."""
    names = ["lead", "shift", "id", "place", "spot", "part"]
    for batch in pieces(batches):
        rows: dict[tuple[int, bytes], tuple] = {}
        again, documents = [], texts(batch["text"])
        text, row, at, first, stop = anchors(documents, length)
        begin = np.cumsum([0, *map(len, documents)])
        listed = batch["anchors"]
        owner = np.repeat(np.arange(len(documents)), listed.value_lengths().to_numpy())
        inside = listed.flatten().to_numpy() - batch["spot"].to_numpy()[owner]
        own = inside >> ROW == 0  # others belong to a row of the same hash
        chosen = np.isin(at, (inside + begin[owner])[own])
        number, place, spot = (batch[c].to_pylist() for c in ("id", "place", "spot"))
        for i, a, b, e in zip(row[chosen].tolist(), (at - first)[chosen].tolist(), first[chosen].tolist(), stop[chosen].tolist()):
            part = text[b:e + length - 1]
            new = (int.from_bytes(part[a:a + 8], "big", signed=True), a, number[i], place[i], spot[i] + b - int(begin[i]), part)
            known = rows.setdefault((a, part), new)
            if known is not new:
                early, late = sorted((known, new), key=lambda r: (r[2] is not None, r[2] or 0, r[3], r[4]))
                rows[a, part] = early
                again.append((None, None, *late[2:5], len(part).to_bytes(4, "little")))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows.values(), *again) if rows else [[]] * 6, (
            pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names)


def _bucket_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeats of each bucket, and strings to compare with other buckets, which have a digest as ``string``."""
    for batch in pieces(batches):
        number, place, first = (batch[c].fill_null(0).to_numpy() for c in ("id", "place", "spot"))
        blank = np.asarray(batch["id"].is_null())
        parts = batch["part"].to_pylist()
        sent = np.asarray(batch["lead"].is_valid())
        found = [(i, 0, int.from_bytes(parts[i], "little")) for i in np.flatnonzero(~sent)]
        opened = np.empty((2, 0), np.int64)
        some = np.flatnonzero(sent)
        if len(some):
            order = np.lexsort((first[some], place[some], number[some], ~blank[some]))
            age = np.empty(len(some), np.int64)
            age[order] = np.arange(len(some))
            lead, shift = (batch[c].fill_null(0).to_numpy()[some] for c in ("lead", "shift"))
            late, opened, whole = compare(lead.view(np.uint64), shift.astype(np.int64), age, [parts[i] for i in some], length)
            found += [(i, 0, len(parts[i])) for i in some[whole]]
            edge = np.append(True, (np.diff(late[0]) != 0) | (np.diff(late[1]) != 1))[:late.shape[1]]
            starts = np.flatnonzero(edge)
            ends = np.append(starts[1:], late.shape[1]) - 1
            found += list(zip(some[late[0][starts]], late[1][starts], late[1][ends] + length)) if len(starts) else []
            opened = np.stack([some[opened[0]], opened[1]])
        row = np.array([f[0] for f in found] + opened[0].tolist(), dtype=np.int64)
        begin = np.array([f[1] for f in found] + opened[1].tolist(), dtype=np.int64)
        end = np.array([f[2] for f in found] + (opened[1] + length).tolist(), dtype=np.int64)
        start = first[row] + begin
        name = [n.tobytes() for n in place[row[:len(found)]]]
        name += [b"=" + xxhash.xxh3_128_digest(parts[i][p:p + length]) for i, p in opened.T.tolist()]
        yield pa.record_batch([pa.array(name, pa.binary()), pa.array(np.arange(len(row)) < len(found)), batch["id"].take(pa.array(row)),
                               pa.array(place[row]), pa.array(start), pa.array(end - begin)], ["string", "known", "id", "place", "spot", "size"])


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` (``id``, ``text``) with a hash of both as ``place``, and ``spot``, where the text begins among rows of the same hash.

    Neither depends on the order in which rows are read, so each step that reads the rows anew knows them again. All of them
    share one shuffle by ``place``.
    """
    number = F.row_number().over(Window.partitionBy("place").orderBy("id", "text"))
    return docs.withColumn("place", F.xxhash64("id", "text")).withColumn("spot", F.shiftleft(number.cast("long"), ROW))


def whole_copies(docs: DataFrame, length: int) -> DataFrame:
    """(``place``, ``spot``, ``size``) of the ``placed`` documents whose whole text is also that of an earlier one."""
    order = F.struct(F.col("id").isNotNull().alias("named"), "id", "place", "spot")
    known = docs.select("place", "spot", F.octet_length("text").cast("long").alias("size"), F.unhex(F.sha2("text", 256)).alias("proof"),
                        order.alias("order")).filter(F.col("size") >= length)
    first = known.groupBy("proof").agg(F.min("order").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return known.join(first, "proof").filter(F.col("order") != F.col("first")).select("place", "spot", "size")


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(``place``, ``spot``, ``size``) of runs of bytes of ``placed`` documents that repeat earlier strings of ``length`` bytes.

    Runs of a row may overlap.
    """
    spark = docs.sparkSession
    marks = docs.mapInArrow(lambda b: _anchor_rows(b, length), "key long, known boolean, place long, spot long")
    repeated = (marks.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("known OR n > 1")
                .groupBy("place").agg(F.collect_list("spot").alias("anchors")))
    suffixes = docs.join(repeated, "place").mapInArrow(
        lambda b: _suffix_rows(b, length), "lead long, shift int, id long, place long, spot long, part binary")
    buckets = (suffixes.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "lead", "place", "spot")
               .sortWithinPartitions("lead")
               .mapInArrow(lambda b: _bucket_rows(b, length), "string binary, known boolean, id long, place long, spot long, size long"))
    across = Window.partitionBy("string").orderBy(F.col("id").asc_nulls_first(), "place", "spot")
    return (buckets.withColumn("rank", F.row_number().over(across)).filter("known OR rank > 1")
            .select("place", "spot", "size"))


def _cut(text: bytes, ranges: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """(bytes removed, runs removed, what is left) of a text without ``ranges``."""
    kept, end, removed, runs = [], 0, 0, 0
    at = -1
    for start, stop in sorted(ranges):
        if start > at:
            runs += 1
            kept.append(text[end:start])
        removed += max(0, stop - max(start, at))
        at = end = max(at, stop)
    return removed, runs, b"".join([*kept, text[end:]])


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: the id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    Texts are UTF-8 bytes, and a null text is empty. A byte goes if a string of ``length`` bytes around it also starts earlier: in
    a row with a smaller id, or further up in the same text. Null ids come first; rows that repeat an id
    have a fixed order of their own. ``n_spans`` counts the runs of removed bytes. What is left need not be valid UTF-8.
    Other columns are not read.
    """
    if length < GRAM + 8 or length > 256:
        raise ValueError(f"length is between {GRAM + 8} and 256")
    docs = placed(docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    copies = whole_copies(docs, length)
    first = (docs.join(copies.groupBy("place").agg(F.collect_list("spot").alias("later")), "place", "left")
             .filter(F.col("later").isNull() | ~F.array_contains("later", F.col("spot"))).drop("later"))
    runs = find_repeats(first, length).union(copies).groupBy("place").agg(F.collect_list(F.struct("spot", "size")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            whole = texts(batch["text"])
            found = [_cut(t, [(r["spot"] - spot, r["spot"] - spot + r["size"]) for r in runs or [] if r["spot"] >> ROW == spot >> ROW])
                     for t, spot, runs in zip(whole, batch["spot"].to_pylist(), batch["runs"].to_pylist())]
            yield pa.record_batch([batch["id"], pa.array(map(len, whole), pa.int64()), *(pa.array([f[i] for f in found], t) for i, t in (
                (0, pa.int64()), (1, pa.int64()), (2, pa.binary())))], [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(runs, "place", "left").mapInArrow(
        cut, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")
