import dataclasses
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from hostmart import cli
from hostmart.ingest.lookups import load_lookup_tables
from hostmart.models.silver import malformed_cells
from hostmart.quality.layers import layer_reconciliation
from tests.compare import collect_tuples
from tests.made_up import make_listing_csv


def test_cli_end_to_end_from_csv_load_to_sql_query(warehouse, tmp_path, capsys):
    def run_cli(*args):
        cli.main(["--warehouse", warehouse.location, *args])
        return capsys.readouterr().out

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "05_2020.csv").write_text(
        make_listing_csv({}, {"listing_id": 2, "host_id": 11})
    )
    (tmp_path / "lga_codes.csv").write_text("LGA_CODE,LGA_NAME\n00001,Northshire")
    with pytest.raises(SystemExit, match="no table has been published"):
        run_cli("check")
    assert run_cli("load-files", str(landing_dir)) == "2 rows added\n"
    run_cli("load-lookups", str(tmp_path))
    assert "fact_listing" in run_cli("build")
    (landing_dir / "06_2020.csv").write_text(
        make_listing_csv({"listing_id": 3, "host_id": 12})
    )
    assert "fact_listing" in run_cli(
        "refresh", str(tmp_path), "--files", str(landing_dir)
    )
    output = run_cli(
        "sql",
        "SELECT lga_code, total_estimated_revenue FROM gold_mart_listing_neighbourhood",
    )
    assert "|00001|3000.00|" in output.replace(" ", "")
