import dataclasses

import pyarrow.parquet as pq
import pytest

from hostmart.ingest import queries
from hostmart.ingest.landing import (
    audit_file_texts,
    audit_records,
    write_landing_files,
    extract_listing_rows,
    load_landing_folder,
    parse_file_texts,
)
from hostmart.schema import LISTING_HEADER
from tests.brute_force import file_audit, parse_listing_records
from tests.compare import assert_same_rows, run_reference_sql
from tests.made_up import make_df, make_listing_csv, make_edge_case_files

FILE_TEXT_SCHEMA = "file_name string, file_text string"


@pytest.fixture(scope="module")
def files(odd_dir) -> list[tuple[str, str]]:
    return sorted(
        tuple(row.values())
        for row in pq.read_table(f"{odd_dir}/listing_files.parquet").to_pylist()
    )


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return landing_dir


def test_parsing_matches_python_csv_module(spark, odd_dir, files):
    expected = [record for file in files for record in parse_listing_records(*file)]
    assert_same_rows(queries.parse_listing_files(spark, odd_dir), expected)


def test_every_file_is_audited(spark, odd_dir, files):
    assert_same_rows(
        queries.listing_file_audit(spark, odd_dir),
        [file_audit(*file) for file in files],
    )


def test_file_load_inserts_only_first_record_per_new_key(spark, odd_dir, files):
    seen_keys = {
        (row["listing_id"], row["scraped_date"])
        for row in run_reference_sql(odd_dir, "load_listings")
    }
    expected = []
    for record in (record for file in files for record in parse_listing_records(*file)):
        key = record[2], record[4]
        if key not in seen_keys and max(map(len, record[2:])) <= 255:
            seen_keys.add(key)
            expected.append(record)
    assert_same_rows(queries.load_listing_files(spark, odd_dir), expected)


def test_parsing_preserves_long_fields_and_unescaped_quotes(spark):
    long_name = 'made-up "name",\n' * 50_000
    csv_text = make_listing_csv(
        {"host_name": long_name}, {"host_name": "STRAY"}, {}
    ).replace("STRAY", 'a 5" nail')
    parsed_df = parse_file_texts(
        make_df(spark, [("a.csv", csv_text)], FILE_TEXT_SCHEMA)
    )
    assert_same_rows(
        parsed_df.select("record_no", "host_name"),
        [(1, long_name), (2, 'a 5" nail'), (3, "Testa")],
    )


@pytest.mark.parametrize("block_bytes", [7, 700])
def test_parsed_rows_and_audit_are_independent_of_block_size(
    spark, tmp_path, block_bytes
):
    file_texts = make_edge_case_files(seed=11, count=12) | {
        "tall.csv": make_listing_csv(
            {"host_name": 'a\n\n"b",\r\n' * 200},
            {},
            header=(*LISTING_HEADER, "two\n\nlines"),
        ),
        # Synthetic malformed CSV: quotes inside unquoted fields.
        "stray.csv": make_listing_csv({}, {"host_name": "x\ny"}, {}, {}).replace(
            "Testa", 'a 5" nail'
        ),
    }
    landing_folder = write_landing_files(
        make_df(spark, list(file_texts.items()), FILE_TEXT_SCHEMA),
        str(tmp_path / "new"),
    )
    records_df = dataclasses.replace(landing_folder, block_bytes=block_bytes).records(
        LISTING_HEADER
    )
    assert_same_rows(
        extract_listing_rows(records_df),
        [
            record
            for file in file_texts.items()
            for record in parse_listing_records(*file)
        ],
    )
    assert_same_rows(
        audit_records(records_df),
        [file_audit(*file) for file in file_texts.items() if file[0].endswith(".csv")],
    )
