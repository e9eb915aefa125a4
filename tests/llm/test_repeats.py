"""Repeated passages against a search of all strings in small made-up texts."""

import random

import pytest

from tillroll.llm.repeats import remove_repeats


def plain(rows, length):
    """(id, bytes, removed, runs, rest) of each text by looking up every string."""
    seen, found = set(), []
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = [True] * length
            seen.add(data[at:at + length])
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        found.append((i, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(n))
    passages = [words(n) for n in (15, 20, 30, 60)]
    texts = [None, "", "short", "x" * 700, "ab" * 150, "y" + "x" * 300, " " * 130, "0123456789" * 40]
    for _ in range(60):
        texts.append(words(rng.randint(0, 20)) + "".join(p[rng.randint(0, 9):] + words(rng.randint(0, 4)) for p in rng.choices(passages, k=rng.randint(0, 3))))
    texts += [passages[3], passages[3][:-1] + "!", texts[20], texts[20], words(5000), "é" * 90]
    rng.shuffle(texts)
    return [(None, passages[2] + " first"), *((3 * i - 40, t) for i, t in enumerate(texts))]


@pytest.mark.parametrize("length, batch", [(100, 10000), (40, 10000), (40, 7)])
def test_repeats_are_those_of_a_full_search(spark, rows, length, batch):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # small batches cut groups of equals in many places
    try:
        docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, place int, kept string").repartition(5)
        found = remove_repeats(docs, length)
        assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    expected = {i: rest for i, *rest in map(list, plain(rows, length))}
    assert len(got) == len(rows)
    assert {i: got[i] for i in got if got[i] != tuple(expected[i])} == {}


def test_repeated_and_missing_ids(spark):
    text = "made up words that stand here twice, " * 2 + "and then once more in another row of the table"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    found = sorted(r.n_removed for r in remove_repeats(docs).collect())
    assert found == [0, 0, len(text), len(text)]
    assert remove_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(docs, 10)
