"""Rules in other markets and back-tests against plain Python versions on small made-up lines."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import lines
from tillroll.operators import backtests as T
from tillroll.operators.cleaning import clean_lines


END = dt.datetime(2023, 5, 31, 12, 30)


def sales(seed, changed_from=None):
    """Made-up lines over 14 months; with ``changed_from`` those from that time on differ, but for the last."""
    rng = random.Random(seed)
    rows = []
    for i in range(1500):
        at = END - dt.timedelta(minutes=rng.randrange(14 * 30 * 1440))
        product = rng.choice("ABCDEFG")
        row = [i, rng.choice([None, *(f"N{k}" for k in range(200))]), product, product, rng.randint(1, 9), at, Decimal(rng.randint(1, 900)) / 100, rng.randrange(60), "United Kingdom"]
        if changed_from and at >= changed_from:
            row[4] += 5
            row[7] = (row[7] + 1) % 60
        rows.append(tuple(row))
    return [*rows, (9999, "LAST", "A", "A", 1, END, Decimal(1), 1, "United Kingdom")]


# The last sale minus 3, 6, 9 and 12 calendar months; a missing day becomes the month's last.
CUTS = [dt.datetime(2023, 2, 28, 12, 30), dt.datetime(2022, 11, 30, 12, 30), dt.datetime(2022, 8, 31, 12, 30), dt.datetime(2022, 5, 31, 12, 30)]


def test_features_at_all_cuts(spark):
    rows = sales(1)
    tx = clean_lines(lines(spark, rows))
    assert T.cut_offs(tx) == CUTS
    expected = {}
    for k, cut in enumerate(CUTS):
        upto = CUTS[k - 1] if k else dt.datetime.max
        for customer in {r[7] for r in rows if r[5] < cut}:
            past = [r for r in rows if r[7] == customer and r[5] < cut]
            spend = lambda own: sum((r[4] * r[6] for r in own), Decimal(0))
            expected[k + 1, customer] = ((cut - max(r[5] for r in past)).days, len({r[1] for r in past} - {None}), spend(past),
                                         spend(r for r in rows if r[7] == customer and cut <= r[5] < upto))
    got = {(r.cut, r.CustomerID): tuple(r)[2:] for r in T.features_at(tx, CUTS).collect()}
    assert got == expected


def test_later_sales_do_not_change_predictions(spark):
    found = [{(r.months_back, r.CustomerID): r for r in T.spend_backtest(clean_lines(lines(spark, sales(2, change))), trees=4).collect()} for change in (None, CUTS[1])]
    assert {m for m, _ in found[0]} == {3, 6}
    older = lambda rows: {k: r.predicted for k, r in rows.items() if k[0] == 6}
    assert older(found[0]) == older(found[1])
    assert [r.actual for k, r in sorted(found[0].items()) if k[0] == 6] != [r.actual for k, r in sorted(found[1].items()) if k[0] == 6]
    errors = T.spend_errors(spark.createDataFrame(list(found[0].values()))).collect()
    assert [r.months_back for r in errors] == [3, 6] and all(r.rmse > 0 for r in errors)


def test_no_fold_without_two_earlier_cuts(spark):
    short = [r for r in sales(3) if r[5] > CUTS[1]]
    assert T.spend_backtest(clean_lines(lines(spark, short))).count() == 0
    assert T.spend_backtest(clean_lines(lines(spark, []))).count() == 0


def test_hit_rates(spark):
    tested = T.bought_later(spark.createDataFrame([(1, 1, "A"), (1, 2, "B"), (2, 1, "A")], "CustomerID long, rank int, item string"),
                            spark.createDataFrame([(1, "A"), (1, "A"), (2, "a"), (2, None)], "CustomerID long, Description string"))
    assert {(r.rank, r.suggestions, r.bought) for r in T.hit_rates(tested).collect()} == {(None, 3, 1), (1, 2, 1), (2, 1, 0)}
    assert tested.filter(F.col("bought")).count() == 1
