"""Column scan against Python's own search for addresses and numbers."""

import re
import time

from ridelake.plans.privacy import SCANNED_TABLES, pii_column_scan, scan_text_columns

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+\.[A-Za-z]{2,}")
PHONE = re.compile(r"(?<![A-Za-z0-9])(\+99 555 \d{3} \d{4}|\(555\) \d{3}-\d{4}|555\d{7})(?![A-Za-z0-9])", re.ASCII)


def searched(table):
    rows = table.collect()
    found = {}
    for name, kind in table.dtypes:
        if kind == "string":
            filled = [r[name] for r in rows if r[name] is not None]
            found[name] = (len(filled), sum(bool(EMAIL.search(v)) for v in filled),
                           sum(bool(PHONE.search(v)) for v in filled))
    return found


def test_every_string_column(spark, odd):
    got = {}
    for r in pii_column_scan(spark, odd).collect():
        got.setdefault(r.table_name, {})[r.column_name] = tuple(r)[2:]
    assert got == {name: searched(spark.read.parquet(f"{odd}/{name}.parquet")) for name in SCANNED_TABLES}
    assert got["feedback"]["comment"][1] > 0 and got["drivers"]["phone"][2] > 0


def test_forms_and_long_runs(spark):
    """Made-up addresses and numbers, right and wrong ones."""
    values = ["a@b.cd", "a@b.c", "@b.cd", "x a@b.c.de", "5551234567", "x5551234567", "55512345678", "(555) 123-4567",
              "tel:+99 555 123 4567.", "+99 555 1234567", "é5551234567", "٣5551234567", "", None]
    table = spark.createDataFrame([(v, 1) for v in values], "v string, n int")
    row, = scan_text_columns(table, "t").collect()
    assert tuple(row) == ("t", "v", *searched(table)["v"])
    assert tuple(scan_text_columns(table.limit(0), "t").first())[2:] == (0, 0, 0)


def test_long_runs_take_linear_time(spark):
    values = ["7" * 1_000_000, "a@" * 500_000, "a@" + "b" * 1_000_000]
    table = spark.createDataFrame([(v,) for v in values], "v string")
    began = time.time()
    assert tuple(scan_text_columns(table, "t").first())[2:] == (3, 0, 0) and time.time() - began < 30
