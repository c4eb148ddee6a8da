"""Readiness of the raw tables without reading all sales."""
from storeledger.sources import ingest
from tests import fixtures as fx

ROW = fx.SALES[1][0][:-1]
REFUSED = ("T1", "2023-02-29", *ROW[2:])


def sales(spark, files):
    rows = [(*(ROW if good else REFUSED), f"sales_transaction_raw_f{i:02}_20240112.tsv") for i, good in enumerate(files)]
    return fx.frame(spark, (fx.SALES_COLUMNS, rows)).coalesce(1), fx.empty_unit_layout(spark)


def test_the_first_accepted_file_is_enough(spark):
    found = ingest.first_accepted_sales(*sales(spark, [False, False, True, True, *[False] * 5, *[True] * 50]), rows=1)
    names = {r.file_name for r in found.collect()}
    assert names == {"sales_transaction_raw_f02_20240112.tsv", "sales_transaction_raw_f03_20240112.tsv"}
