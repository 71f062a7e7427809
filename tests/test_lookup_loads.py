"""Tests for lookup table loads. All place names and figures are synthetic."""

import pytest

from hostmart.errors import LoadRefusedError, MissingColumnsError
from hostmart.ingest.lookups import LOOKUP_TABLES, load_lookup_table, load_lookup_tables
from hostmart.schema import CENSUS_MEDIANS, RAW_SCHEMAS
from tests.compare import assert_same_rows


@pytest.fixture
def sources(tmp_path):
    source_dir = tmp_path / "sources"
    source_dir.mkdir()
    return source_dir


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_measures_are_rounded_and_extra_columns_dropped(
    warehouse, sources, line_end
):
    header = ",".join(
        ["NOTE", "LGA_CODE_2016", *(name.capitalize() for name in CENSUS_MEDIANS)]
    )
    (sources / "census_g02.csv").write_bytes(
        f"{header}{line_end}x,LGA00001,40,,n/a,3e10,7,0.8,9,2.5".encode()
    )
    load_lookup_table(warehouse, str(sources), "census_g02")
    assert_same_rows(
        warehouse.raw("census_g02").read(),
        [("LGA00001", 40, None, None, None, 7, 1, 9, 3)],
    )


def test_text_is_stored_unchanged(warehouse, sources):
    (sources / "lga_codes.csv").write_bytes(
        '﻿LGA_CODE,LGA_NAME\r\n00001," A, ""b"" "\r\n00002,\r\n3,""'.encode()
    )
    load_lookup_table(warehouse, str(sources), "lga_codes")
    assert_same_rows(
        warehouse.raw("lga_codes").read(),
        [("00001", ' A, "b" '), ("00002", None), ("3", "")],
    )


@pytest.mark.parametrize(
    "records", ["2,B\n2,C", "2,B\n,C", "2,B\n1,C"], ids=["repeated", "null", "stored"]
)
def test_primary_key_violation_rejects_entire_load(warehouse, sources, records):
    (sources / "lga_codes.csv").write_text("LGA_CODE,LGA_NAME\n1,A")
    load_lookup_table(warehouse, str(sources), "lga_codes", archive=True)
    (sources / "lga_codes.csv").write_text(f"LGA_CODE,LGA_NAME\n{records}")
    with pytest.raises(LoadRefusedError):
        load_lookup_table(warehouse, str(sources), "lga_codes", archive=True)
    assert_same_rows(warehouse.raw("lga_codes").read(), [("1", "A")])
    assert (sources / "lga_codes.csv").exists()


def test_load_fails_on_missing_column(warehouse, sources):
    (sources / "lga_suburbs.csv").write_text("LGA_NAME\nA")
    with pytest.raises(MissingColumnsError, match="suburb_name"):
        load_lookup_table(warehouse, str(sources), "lga_suburbs")


def test_source_is_ingested_once_then_archived(warehouse, sources):
    (sources / "lga_suburbs.csv").write_text("LGA_NAME,SUBURB_NAME\nA,B\nA,B\n,\n")
    for archive in (False, True, True):
        load_lookup_table(warehouse, str(sources), "lga_suburbs", archive)
    assert_same_rows(
        warehouse.raw("lga_suburbs").read(), [("A", "B"), ("A", "B"), (None, None)]
    )
    assert [path.parent.parent.name for path in sources.rglob("*.csv")] == ["_archive"]


def test_missing_and_empty_sources_create_empty_tables(warehouse, sources):
    (sources / "lga_codes.csv").write_text("")
    (sources / "lga_suburbs.csv").write_text("LGA_NAME,SUBURB_NAME\n")
    (sources / "census_g02.csv").write_text("\n")
    load_lookup_tables(warehouse, str(sources))
    for name in LOOKUP_TABLES:
        table = warehouse.raw(name)
        assert (
            table.exists
            and table.read().isEmpty()
            and table.read().schema == RAW_SCHEMAS[name]
        )


def test_reload_skips_reordered_source_and_appends_changed_source(warehouse, sources):
    for records in ("A,B\nC,D", "C,D\nA,B\n", "A,D\nC,B"):
        (sources / "lga_suburbs.csv").write_text(f"LGA_NAME,SUBURB_NAME\n{records}")
        load_lookup_tables(warehouse, str(sources))
    assert_same_rows(
        warehouse.raw("lga_suburbs").read(),
        [("A", "B"), ("C", "D"), ("A", "D"), ("C", "B")],
    )


def test_rejected_source_prevents_publishing_other_tables(warehouse, sources):
    (sources / "lga_suburbs.csv").write_text("LGA_NAME,SUBURB_NAME\nA,B")
    (sources / "lga_codes.csv").write_text("LGA_CODE,LGA_NAME\n1,A\n1,B")
    with pytest.raises(LoadRefusedError):
        load_lookup_tables(warehouse, str(sources), archive=True)
    assert not warehouse.raw("lga_suburbs").exists
    assert (sources / "lga_suburbs.csv").exists()
