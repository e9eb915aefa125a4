"""Exact and near duplicate groups against brute force over small made-up texts."""

import hashlib
import random

import pytest
import xxhash

from tillroll.llm.components import connected_components
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.simhash import close_fingerprints, fingerprint, keep_one_of_each_group, near_duplicates

DOCS = "doc_id long, text string, keep_id string, fingerprint string, run int"


def small(text: str | None) -> bytes:
    return "".join(c.lower() if c.isascii() else c for c in text or "").encode()


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    texts = ["", None, " ", "Ab", "aB", "ÄB", "äb", "x" * 200_000] + [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts * 2)] + [(None, "Ab"), (5, "ÄB"), (None, "alone"), (None, "alone")]
    return rows, spark.createDataFrame([(i, t, "x", None, 1) for i, t in rows], DOCS)


@pytest.mark.parametrize("keep,best", [("largest", max), ("smallest", min)])
def test_exact_groups(documents, keep, best):
    rows, df = documents
    groups = {}
    for i, t in rows:
        groups.setdefault(small(t), []).append(i)
    expected = sorted((str(i), str(best((x for x in groups[small(t)] if x is not None), default=None)), len(groups[small(t)]),
                       hashlib.sha256(small(t)).hexdigest()) for i, t in rows)
    found = exact_duplicates(df, keep=keep).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def plain_fingerprint(text: str | None) -> int:
    words = small(text).split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0


def roots(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {n: top(n) for n in nodes}


def test_near_groups(documents):
    rows, df = documents
    prints = {t: plain_fingerprint(t) for _, t in rows}
    assert all(fingerprint((t or "").encode()) == p for t, p in prints.items())
    group = roots(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 4)
    least = {}
    for i, t in rows:
        if i is not None:
            g = group[prints[t]]
            least[g] = min(least.get(g, i), i)
    expected = sorted((str(i), f"{prints[t]:016x}", str(least.get(group[prints[t]]))) for i, t in rows)
    found = near_duplicates(df).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in found) == expected
    stay = keep_one_of_each_group(df)
    assert stay.columns == df.columns
    kept = [r.doc_id for r in stay.collect()]
    assert set(kept) - {None} == set(least.values())
    assert len(kept) == len({group[p] for p in prints.values()})  # repeated rows and rows without an id count as well


@pytest.mark.parametrize("crowd", [1, 64])
def test_links_connect_exactly_the_close_fingerprints(spark, crowd):
    rng = random.Random(2)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for s in seeds for _ in range(12)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    found = connected_components(close_fingerprints(
        spark.createDataFrame([(p,) for p in signed], "fingerprint long"), crowd=crowd)).collect()
    mask = (1 << 64) - 1
    expected = roots(signed, lambda a, b: ((a ^ b) & mask).bit_count() <= 4)
    linked = {r.node: r.root for r in found}
    assert {n: linked.get(n, n) for n in signed} == expected


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(900, 950), (950, 950)], "a long, b long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {n: 1 for n in range(1, 301)} | {900: 900, 950: 900}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_duplicates(none).count() == near_duplicates(none).count() == keep_one_of_each_group(none).count() == 0
