"""Reading large CSV files in byte ranges, with line breaks inside quoted fields.

Spark hands each task a byte range of a file, and whether a range begins inside a quoted field depends on everything
before it. So each range is worked out for both cases at once. What a line does to the quotes is known from the
line alone: it leaves them open or closed whatever came before, keeps them as they were, or turns them. One row for
each range is enough to find, in file order, which of the two cases holds, and then only records that
span several lines are put together. No file has to fit in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.ranking import with_global_position
from tillroll.sources.artifacts import load_table, save_table

# A quoted field up to its closing quote, and a field that ends within the line.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_CLOSED = rf'(?:{_QUOTED}"(?=,|\r?\z)|(?!{_QUOTED}\z)[^,]*+)'
# Lines that end inside a quoted field: when they begin outside of one, and when they begin inside.
OPENS = rf"\A(?:{_CLOSED},)*+{_QUOTED}\z"
STAYS_OPEN = rf'\A[^"]*+(?:"(?!,|\r?\z)"?+[^"]*+)*+(?:\z|",(?:{_CLOSED},)*+{_QUOTED}\z)'


def _with_open_quotes(rows: DataFrame, order: WindowSpec, cases: dict[str, bool]) -> DataFrame:
    """Adds, for each name in ``cases``, ``name_begins`` and ``name_ends``: whether the row begins and ends inside quotes if the first row begins as given.

    ``rows`` says in ``opens`` and ``stays`` whether a row ends inside quotes when it begins outside and inside.
    """
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turned = rows.withColumn("_turns", F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(upto) % 2 == 1)
    # Rows that end the same way in both cases settle the state; later turns are counted from there.
    settled = turned.withColumn("_settled", F.last(F.when(F.col("opens") == F.col("stays"), F.col("opens") != F.col("_turns")), True).over(upto))
    ends = settled.withColumns({f"{name}_ends": F.coalesce("_settled", F.lit(inside)) != F.col("_turns") for name, inside in cases.items()})
    return ends.withColumns({f"{name}_begins": F.lag(f"{name}_ends", 1, inside).over(order) for name, inside in cases.items()}).drop("_turns", "_settled")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line with its place, and both cases of its range: quotes, records begun so far, and text lines up to the last beginning."""
    read = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("at"), F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"))
    told = read.select("*", F.col("line").rlike(OPENS).alias("opens"), F.col("line").rlike(STAYS_OPEN).alias("stays"),
                       (~F.col("line").isin("", "\r")).alias("has_text"))
    order = Window.partitionBy("file_name", "range").orderBy("at")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cases = {"outside": False, "inside": True}
    rows = _with_open_quotes(told, order, cases).withColumn("texts", F.sum(F.col("has_text").cast("bigint")).over(upto))
    for name in cases:
        first = ~F.col(f"{name}_begins")
        rows = rows.withColumns({f"{name}_records": F.sum((first & F.col("has_text")).cast("bigint")).over(upto),
                                 f"{name}_since": F.last(F.when(first, F.col("texts")), True).over(upto)})
    return rows.select("file_name", "range", "at", "line", "has_text", "texts", *(
        F.struct(*(F.col(f"{name}_{c}").alias(c) for c in ("begins", "ends", "records", "since"))).alias(name) for name in cases))


def _ranges(lines: DataFrame) -> DataFrame:
    """One row for each range: whether it begins inside quotes, what came before it in the file, and how the file ends."""
    last = lines.groupBy("file_name", "range").agg(F.max_by(F.struct("texts", "outside", "inside"), "at").alias("last"))
    order = Window.partitionBy("file_name").orderBy("range")
    known = _with_open_quotes(last.select("*", F.col("last.outside.ends").alias("opens"), F.col("last.inside.ends").alias("stays")), order, {"file": False})
    case = F.when(F.col("file_begins"), F.col("last.inside")).otherwise(F.col("last.outside"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = known.withColumn("case", case).withColumns({
        "records_before": F.coalesce(F.sum("case.records").over(before), F.lit(0)),
        "texts_before": F.coalesce(F.sum("last.texts").over(before), F.lit(0))})
    return sums.select("file_name", "range", F.col("file_begins").alias("begins_inside"), "records_before", "texts_before",
                       F.last("file_ends").over(whole).alias("never_closed"), F.sum("case.records").over(whole).alias("all_records"),
                       F.last(F.col("case.since") + F.col("texts_before"), True).over(whole).alias("last_since"))


def csv_records(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """(file_id, file_name, record_no, record) of the Latin-1 CSV files at ``path``, which may be of any size.

    Files are numbered from 1 in the order of their names, and records from 1 after the header; empty lines don't count.
    A field that starts with a quote may hold commas and line breaks. Where a quote is never closed up to the end of the file, it is plain text, and each line from
    that record on is a record of its own. A file without lines has no number. Lines are kept below ``folder`` in ``lines_in_ranges``.
    """
    save_table(_lines(spark, path), folder, "lines_in_ranges")
    lines = load_table(spark, folder, "lines_in_ranges")
    ranges = _ranges(lines)
    names = with_global_position(ranges.select("file_name").distinct(), [F.col("file_name")], "file_id")

    def placed(case: Column) -> Column:
        number = case["records"] + F.col("records_before")
        loose = F.col("never_closed") & (number == F.col("all_records"))
        return F.struct((number + F.when(loose, F.col("texts") + F.col("texts_before") - F.col("last_since")).otherwise(0)).alias("number"),
                        ((case["begins"] | case["ends"]) & ~loose).alias("in_part"))

    found = lines.join(ranges, ["file_name", "range"]).select("file_name", "range", "at", "line", "has_text", placed(
        F.when(F.col("begins_inside"), F.col("inside")).otherwise(F.col("outside"))).alias("to")).select("*", "to.*")
    whole = found.where("NOT in_part AND has_text").select("file_name", "number", "line")
    parts = found.where("in_part").groupBy("file_name", "number").agg(F.sort_array(F.collect_list(F.struct("range", "at", "line"))).alias("parts"))
    joined = parts.select("file_name", "number", F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("line"))
    return whole.unionByName(joined).where("number > 1").join(names, "file_name").select(
        "file_id", "file_name", (F.col("number") - 1).alias("record_no"), F.regexp_replace("line", r"\r\z", "").alias("record"))
