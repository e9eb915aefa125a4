"""Streaming jobs over a landing folder filled file by file, with stops and restarts."""

import datetime as dt
import os
from decimal import Decimal

from tests.fixtures import EDGE_LINES, lines
from tillroll.schemas import INVOICE_LINES
from tillroll.streaming import clean_stream as CS


def in_arrival_order(batches):
    """Renumber row_order by arrival position, as the stream's input guarantees."""
    out, n = [], 0
    for batch in batches:
        renumbered = []
        for row in batch:
            renumbered.append((n, *row[1:]))
            n += 1
        out.append(renumbered)
    return out


# Batches of the edge lines plus repeats that arrive later: copies of earlier
# lines in a later file, two copies within one file, and a line for an old month.
BATCHES = in_arrival_order([
    EDGE_LINES[:4],
    EDGE_LINES[4:8] + [EDGE_LINES[2]],
    EDGE_LINES[8:] + [EDGE_LINES[0], EDGE_LINES[0], EDGE_LINES[3]],
])


def drop_file(spark, folder, i, rows):
    lines(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{i:03d}"))


def landing_stream(spark, folder):
    return (spark.readStream.schema(INVOICE_LINES).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_state_of_all_lines_is_kept_on_disk_and_settings_are_put_back(spark, tmp_path):
    folder, out = str(tmp_path / "landing"), str(tmp_path / "out")
    drop_file(spark, folder, 0, BATCHES[0])
    before = {key: spark.conf.get(key, None) for key in CS.STATE_CONF}
    stream = spark.readStream.schema(INVOICE_LINES).option("recursiveFileLookup", "true").parquet(folder)
    CS.run_clean_stream(stream, out).awaitTermination()
    with open(os.path.join(out, "_checkpoint", "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert {key: spark.conf.get(key, None) for key in CS.STATE_CONF} == before
