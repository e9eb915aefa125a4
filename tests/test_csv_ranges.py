"""Reading CSV files in byte ranges: the same records wherever the ranges begin."""

import pytest
from tillroll.sources.csv_ranges import csv_records

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
END = ",1,1/2/2023 9:05,2.5,7,France"


@pytest.fixture
def ranges_of(spark):
    """Sets the size of the byte ranges in which files are read."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}
    yield lambda size: [spark.conf.set(n, v) for n, v in zip(names, (size, 1))]
    for name, value in before.items():
        spark.conf.set(name, value)


# Made-up files: line breaks in quotes, doubled and plain quotes, empty lines, and fields that are quotes and commas alone.
FILES = {
    "a.csv": f'{HEADER}\r\n\r\n1,A,"TWO\nLI,NES ""Q""\n\n"{END}\r\n2,A,5" PLATE{END}\n"3","","""\r\n"""{END}\n\n4,A,B\n5,"x\ny","\n,"{END}\n6,A,CAF\xc9 "{END}',
    "b.csv": f'{HEADER}\n1,A,"a, b"{END}\n',
    "c.csv": HEADER,
    # The quote that opens in record 2 is never closed.
    "d.csv": f'{HEADER}\n1,A,"x\ny"{END}\n2,A,"OPEN{END}\n\n3,A,B{END}\n4,A,5" C{END}\n',
}


def test_nothing_to_read(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "empty.csv").write_bytes(b"")
    assert csv_records(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 0
