"""Small hand-built inputs with the edge cases the operators must handle."""

import datetime as dt
from decimal import Decimal

from tillroll.schemas import INVOICE_LINES


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Eleven made-up invoice lines for the tests: an exact repeat (2.50 vs 2.5 compare equal as decimals),
# a trailing-space description, a cancellation, a guest line, a zero quantity,
# a zero price, a 0.001 price and a customer 0.
EDGE_LINES = [
    (0, "1001", "A", "MUG", 2, ts("2011-01-10 09:00:00"), Decimal("2.50"), 1, "United Kingdom"),
    (1, "1001", "A", "MUG", 2, ts("2011-01-10 09:00:00"), Decimal("2.5"), 1, "United Kingdom"),
    (2, "1001", "B", "PLATE ", 1, ts("2011-01-10 09:00:00"), Decimal("4.00"), 1, "United Kingdom"),
    (3, "1002", "A", "MUG RED", 4, ts("2011-02-28 12:00:00"), Decimal("3.00"), 2, "France"),
    (4, "1003", "B", "PLATE ", 1, ts("2011-02-28 12:50:00"), Decimal("4.00"), 2, "Belgium"),
    (5, "C1004", "A", "MUG", -1, ts("2011-03-01 10:00:00"), Decimal("2.50"), 1, "United Kingdom"),
    (6, "1005", "A", "MUG", 1, ts("2011-03-02 10:00:00"), Decimal("2.50"), None, "United Kingdom"),
    (7, "1006", "C", None, 5, ts("2011-05-30 18:00:00"), Decimal("0.001"), 0, "United Kingdom"),
    (8, "1007", "A", "MUG", 0, ts("2011-04-01 10:00:00"), Decimal("2.50"), 3, "United Kingdom"),
    (9, "1007", "B", "PLATE ", 1, ts("2011-04-01 10:00:00"), Decimal("0.00"), 3, "United Kingdom"),
    (10, "1008", "A", "MUG", 1, ts("2011-05-31 12:50:00"), Decimal("2.50"), 3, "United Kingdom"),
]


def edge_lines(spark, extra=()):
    return spark.createDataFrame(EDGE_LINES + list(extra), INVOICE_LINES)


def lines(spark, rows):
    return spark.createDataFrame(rows, INVOICE_LINES)
