"""Spelling variants: words that one inserted, deleted or replaced character turns into a more frequent word.

Every word is marked with a terminator and turned round at each of its characters (Permuterm). In the sorted
rotations, words that differ at one place stand together: the edited character comes last in theirs, and the prefix
before it is the same. A word that lacks the character has that prefix as a whole rotation. So
one scan of the groups with equal prefixes finds all neighbours. A group has a word for each letter of the alphabet at most.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import pieces, stored, texts

#: A word of a text whose letters A to Z are in lower case.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Not a letter, so no word contains it.
END = "$"


def count_words(docs: DataFrame) -> DataFrame:
    """(``word``, ``n``) over all of ``docs.text``; A to Z count as lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def emptied() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in pieces(batches):
            for text in texts(batch["text"]):
                counts.update(LETTERS.findall(text.lower().decode()))
            if len(counts) > 1_000_000:
                yield emptied()
        yield emptied()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def neighbours(words: DataFrame) -> DataFrame:
    """(``word``, ``n_near``, ``best``) for each of ``words`` (``word``, ``n``) with a neighbour.

    Neighbours differ by exactly one inserted, deleted or replaced character. ``best`` is the one with the largest ``n``, the first in
    code point order of equals, as a struct of ``less`` (``-n``) and ``word``. Words are distinct and without ``$``.
    """
    marked, at = F.concat("word", F.lit(END)), F.col("at")
    turned = F.concat(F.substr(marked, at + 1), F.substr(marked, F.lit(1), at))
    # In a run of equal letters each deletion gives the same word; the first of the run stands for all.
    first = (at == 1) | (F.substr("word", at, F.lit(1)) != F.substr("word", at - 1, F.lit(1)))
    rotations = (words.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("word"))))
                 .withColumn("rotation", turned)
                 .withColumn("cut", F.explode(F.when(at > 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
                 .select(F.substr("rotation", F.lit(1), F.length("rotation") - F.col("cut")).alias("prefix"),
                         F.struct((-F.col("n")).alias("less"), "word", (F.col("cut") == 1).alias("edited"),
                                  ((F.col("cut") == 1) & first).alias("first")).alias("member")))
    groups = (rotations.repartitionByRange("prefix").sortWithinPartitions("prefix")
              .groupBy("prefix").agg(F.collect_list("member").alias("members")).filter(F.size("members") > 1))

    def near(a, b):
        replaced = a["edited"] & b["edited"] & (a["word"] != b["word"])
        return replaced | (a["first"] & ~b["edited"]) | (b["first"] & ~a["edited"])

    found = F.transform("members", lambda m: F.struct(m["word"].alias("word"), F.filter("members", lambda o: near(m, o)).alias("near")))
    return (groups.select(F.inline(found)).filter(F.size("near") > 0)
            .select("word", F.size("near").cast("long").alias("n_near"),
                    F.array_min(F.transform("near", lambda o: F.struct(o["less"].alias("less"), o["word"].alias("word")))).alias("best"))
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): the end of the chain of ``forms`` (``word``, ``form``). Each round doubles the steps taken."""
    ends = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        on = ends.select(F.col("word").alias("at"), F.col("root").alias("next"))
        ends = stored(ends.select("word", "root").join(on, F.col("root") == F.col("at"), "left")
                      .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        if ends.filter("moved").isEmpty():
            return ends.select("word", "root")


def spelling_variants(docs: DataFrame, shortest: int = 5, rarest: int = 3, times: int = 2,
                      text_col: str = "text") -> DataFrame:
    """One row for each word of ``shortest`` letters and ``rarest`` occurrences at least in all of ``docs``.

    Columns: ``word``, ``form`` (its most frequent neighbour, if that occurs ``times`` as often; else null),
    ``root`` (where the forms lead in the end; the word itself without a form), ``n``, ``n_near`` (how many neighbours it has)
    and ``form_n``. ``times`` is above 1, so forms never go round in a circle. Null texts have no words and
    repeated rows are all counted. Other columns are not read.
    """
    if times <= 1:
        raise ValueError("times is above 1")
    words = stored(count_words(docs.select(F.col(text_col).alias("text"))).filter((F.length("word") >= shortest) & (F.col("n") >= rarest)), "spelling_words")
    fits = -F.col("best.less") >= times * F.col("n")
    judged = stored(words.join(neighbours(words), "word", "left").select(
        "word", F.when(fits, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.less")).alias("form_n")), "spelling_forms")
    return judged.join(_roots(judged.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
