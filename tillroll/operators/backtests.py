"""Back-tests: what the models would have said at an earlier time, against what customers then did."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import MONEY, money_sum, whole_days_between
from tillroll.operators import clv as V

MONTHS = 3


def cut_offs(tx: DataFrame, months: int = MONTHS) -> list[datetime]:
    """The last sale minus ``months``, twice as many and so on, as long as there is a sale at or before that time."""
    first, last = tx.agg(F.min("InvoiceDate"), F.max("InvoiceDate")).first()
    if last is None:
        return []
    steps = ((last.year - first.year) * 12 + last.month - first.month) // months + 1
    back = [F.expr(f"last - INTERVAL {months * (i + 1)} MONTHS") for i in range(steps)]
    found = tx.sparkSession.createDataFrame([(last,)], "last timestamp_ntz").select(*back).first()
    return [t for t in found if t >= first]


def _time(at: datetime) -> Column:
    return F.lit(at.isoformat(" ")).cast("timestamp_ntz")


def features_at(tx: DataFrame, cuts: Sequence[datetime]) -> DataFrame:
    """RFM of every customer at each of ``cuts`` (latest first) and the spend from there to the cut before it, from one scan.

    Columns: ``cut`` (1 for the latest), CustomerID, Recency, Frequency, Monetary and FutureSpend; for the latest cut that is the
    spend to the end of the data. Customers without an earlier sale have no row.

    Lines are summed by customer, invoice and period between two cuts. A customer's periods then add up to each cut, so no line is
    read twice however many cuts there are. An invoice with lines in several periods counts from the first on.
    """
    times = F.array(*map(_time, cuts))
    period = F.size(F.filter(times, lambda t: F.col("InvoiceDate") < t))  # how many cuts the line lies before
    parts = (tx.withColumn("period", period).groupBy("CustomerID", "InvoiceNo", "period")
             .agg(money_sum("TotalPrice").alias("spend"), F.max("InvoiceDate").alias("last"))
             .groupBy("CustomerID", "InvoiceNo").agg(F.max("period").alias("since"),
                                                    F.collect_list(F.struct("period", "spend", "last")).alias("periods")))
    # The first period of an invoice counts it; a null number is none.
    rows = parts.select("CustomerID", "InvoiceNo", "since", F.inline("periods"))
    new = F.count(F.when(F.col("InvoiceNo").isNotNull() & (F.col("period") == F.col("since")), 1))
    periods = rows.groupBy("CustomerID", "period").agg(money_sum("spend").alias("spend"), F.max("last").alias("last"), new.alias("invoices"))
    # A period belongs to every cut after it, and its spend is what the cut right before it has to predict.
    past = F.transform(F.sequence(F.lit(1), F.col("period")), lambda c: F.struct(c.alias("cut"), F.lit(True).alias("past")))
    future = F.array(F.struct((F.col("period") + 1).alias("cut"), F.lit(False).alias("past")))
    uses = periods.select("*", F.inline(F.when(F.col("period") > 0, F.concat(past, future)).otherwise(future)))
    summed = uses.groupBy("CustomerID", "cut").agg(
        F.max(F.when(F.col("past"), F.col("last"))).alias("_last"), F.sum(F.when(F.col("past"), F.col("invoices"))).alias("Frequency"),
        money_sum(F.when(F.col("past"), F.col("spend"))).alias("Monetary"), money_sum(F.when(~F.col("past"), F.col("spend"))).alias("_next"))
    return summed.where((F.col("cut") <= len(cuts)) & F.col("_last").isNotNull()).select(
        "cut", "CustomerID", whole_days_between("_last", F.element_at(times, F.col("cut"))).alias("Recency"), "Frequency", "Monetary",
        F.coalesce("_next", F.lit(0)).cast(MONEY).alias("FutureSpend"))


def spend_backtest(tx: DataFrame, months: int = MONTHS, trees: int = 100) -> DataFrame:
    """(months_back, CustomerID, actual, predicted): each quarter's spend as predicted by a regressor of the quarter before.

    There is a fold for each cut-off that has two more before it. The regressor of a fold sees no sale at or after its cut-off.
    Folds are trained side by side.
    """
    cuts = cut_offs(tx, months)
    if len(cuts) < 3:
        return tx.sparkSession.createDataFrame([], "months_back int, CustomerID bigint, actual decimal(38,3), predicted double")
    rows = features_at(tx, cuts).persist()

    def fold(cut: int) -> DataFrame:
        model = V.fit_clv(rows.where(F.col("cut") == cut + 1), trees=trees)
        return V.predict_clv(rows.where(F.col("cut") == cut), model, "predicted")

    with ThreadPoolExecutor(max_workers=4) as pool:
        folds = list(pool.map(fold, range(1, len(cuts) - 1)))
    found = folds[0]
    for other in folds[1:]:
        found = found.unionByName(other)
    return found.select((F.col("cut") * months).cast("int").alias("months_back"), "CustomerID", F.col("FutureSpend").alias("actual"), "predicted")


def spend_errors(scored: DataFrame) -> DataFrame:
    """The error metrics of each fold of ``spend_backtest``."""
    folds = sorted(r[0] for r in scored.select("months_back").distinct().collect())
    found = [V.regression_metrics(scored.where(F.col("months_back") == m)).select(F.lit(m).alias("months_back"), "*") for m in folds]
    return _all(found)


def _all(tables: list[DataFrame]) -> DataFrame:
    found = tables[0]
    for other in tables[1:]:
        found = found.unionByName(other)
    return found


def bought_later(suggestions: DataFrame, future: DataFrame) -> DataFrame:
    """``suggestions`` (CustomerID, rank, item) with ``bought``: whether a line of ``future`` has that customer and description."""
    later = future.select("CustomerID", F.col("Description").alias("item"), F.lit(True).alias("_later")).distinct()
    return suggestions.join(later, ["CustomerID", "item"], "left").select(
        "CustomerID", "rank", "item", F.coalesce("_later", F.lit(False)).alias("bought"))


def hit_rates(tested: DataFrame) -> DataFrame:
    """(rank, suggestions, bought, share) for each rank and, with a null rank, over all."""
    return tested.rollup("rank").agg(F.count(F.lit(1)).alias("suggestions"), F.count_if("bought").alias("bought")).withColumn(
        "share", F.col("bought") / F.col("suggestions"))
