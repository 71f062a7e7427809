import pyarrow.parquet as pq
from hostmart.quality.deliveries import build_load_ledger
from tests.compare import assert_same_rows
from tests.made_up import JUNE, make_deliveries


def test_load_ledger_compares_normalized_values(spark):
    deliveries_df = make_deliveries(
        spark,
        {"host_name": "x" * 256},
        {"host_name": None},
        {"host_name": None, "line_no": 2},
        {"host_name": "NaN", "source_file": "b.csv"},
        {"host_name": "", "price": "100.0", "source_file": "b.csv"},
    )
    assert_same_rows(
        build_load_ledger(deliveries_df),
        [(JUNE, "a.csv", 3, 1, 1, 0, 1), (JUNE, "b.csv", 2, 0, 1, 1, 0)],
    )
