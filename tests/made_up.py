"""Test data builders. All names, IDs and malformed values are synthetic."""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hostmart.schema import (
    DELIVERY_SCHEMA,
    LISTING_COLUMNS,
    LISTING_HEADER,
    SCORE_COLUMNS,
)
from tests.compare import SOURCES

JUNE, JULY, AUGUST = (date(2020, month, 1) for month in (6, 7, 8))

DEFAULT_ROW = {
    "listing_id": 1,
    "scrape_id": 20200501000000,
    "scraped_date": "2020-05-10",
    "host_id": 10,
    "host_name": "Testa",
    "host_since": "3/4/2015",
    "host_is_superhost": "f",
    "host_neighbourhood": "Fernvale",
    "listing_neighbourhood": "Northshire",
    "property_type": "Flat",
    "room_type": "Whole place",
    "accommodates": "2",
    "price": "100",
    "has_availability": "t",
    "availability_30": "20",
    "number_of_reviews": "5",
    **dict.fromkeys(SCORE_COLUMNS, "9.0"),
    "delivery_date": JUNE,
    "source_file": "a.csv",
}

_MISSING = [None, "", "NaN"]
_COUNTS = [
    "0",
    "2",
    "7",
    "30",
    "31",
    "-1",
    "+5",
    " 3 ",
    "007",
    "2.0",
    "16+",
    "٣",
    "\t4",
    "4\n",
    "2147483648",
    "-99999",
]
_AMOUNTS = [
    *(
        "85",
        "85.0",
        "85.50",
        "64.125",
        "0.005",
        "-0.005",
        "-40",
        "0",
        " 95 ",
        "+1.5",
        "99999999.99",
        "99999999.995",
    ),
    *("85.", ".5", "1e3", "$85", "1,250", "nan", "Infinity", "1." + "4" * 60),
]
_PLACES = [
    "Northshire",
    "NORTHSHIRE",
    " northshire ",
    "Twinton",
    "Élan Bay",
    "élan bay",
    "Nowhere",
    "nan",
    "unknown",
]
_EDGE_CASE_VALUES = {
    "listing_id": [None, -3, 9, 10, 100, *range(20, 40), 731000000000000001],
    "host_id": [None, -1, 9, 10, 10, 10, 10, 100, *range(20, 30)],
    "host_name": [
        *_MISSING,
        "Testa",
        'A "B", C',
        "back\\slash",
        "two\r\nlines",
        " padded ",
        "🙂" * 255,
        "x" * 256,
    ],
    "host_since": [
        *_MISSING,
        "3/4/2015",
        "03/04/2015",
        "29/2/2016",
        "29/2/2015",
        "1/13/2015",
        "1/1/15",
        "1/1/0000",
    ],
    "host_is_superhost": [*_MISSING, "t", "t", "f", "T"],
    "host_neighbourhood": [
        *_MISSING,
        *_PLACES,
        "Fernvale",
        "fernvale ",
        "Fernvael",
        "Borderton",
        "Orphanby",
        "🙂",
    ],
    "listing_neighbourhood": [*_MISSING, *_PLACES],
    "property_type": [*_MISSING, "Flat", "FLAT", "Flat ", "Ｆlat", "🏠"],
    "room_type": [*_MISSING, "Whole place", "whole place", "Own room"],
    "accommodates": _MISSING + _COUNTS,
    "price": _MISSING + _AMOUNTS,
    "has_availability": [*_MISSING, "t", "t", "t", "t", "f", "true"],
    "availability_30": _MISSING + _COUNTS,
    "number_of_reviews": _MISSING + _COUNTS,
    **dict.fromkeys(SCORE_COLUMNS, _MISSING + _AMOUNTS),
}
_EDGE_CASE_DATES = [
    *(
        *_MISSING,
        "2021-02-30",
        "2020-5-10",
        " 2020-05-10",
        "2020-05-10\n",
        "2020-05-10T00",
        "17/08/2020",
    ),
    *("0000-01-01", "0001-01-01", "1582-10-10", "2019-12-31", "2020-02-29"),
]
_EDGE_CASE_LOOKUP_ROWS = {
    "lga_codes": [
        {"lga_code": "00001", "lga_name": "Northshire"},
        {"lga_code": "00002", "lga_name": "Twinton"},
        {"lga_code": "00003", "lga_name": "TWINTON"},
        {"lga_code": "00004", "lga_name": "Élan Bay "},
        {"lga_code": "00005", "lga_name": "Nan"},
        {"lga_code": "00006", "lga_name": "Unknown"},
    ],
    "lga_suburbs": [
        {"lga_name": "NORTHSHIRE", "suburb_name": "FERNVALE"},
        {"lga_name": "NORTHSHIRE", "suburb_name": "FERNVALE"},
        {"lga_name": "Twinton", "suburb_name": "Borderton"},
        {"lga_name": " Northshire", "suburb_name": "BORDERTON"},
        {"lga_name": None, "suburb_name": "ORPHANBY"},
        {"lga_name": "NaN", "suburb_name": "NOWHERE"},
        {"lga_name": "NORTHSHIRE", "suburb_name": ""},
        {"lga_name": None, "suburb_name": None},
    ],
    "census_g01": [
        {"lga_code_2016": "LGA00001", "tot_p_p": 0},
        {"lga_code_2016": "OLD00001", "tot_p_p": 10},
        {
            "lga_code_2016": "LGA00002",
            "tot_p_p": 7,
            "age_20_24_yr_p": 2**31 - 1,
            "age_25_34_yr_p": 2,
        },
    ],
    "census_g02": [
        {
            "lga_code_2016": "LGA00001",
            "median_mortgage_repay_monthly": 2**31 - 1,
            "average_household_size": 2.5,
        },
        {
            "lga_code_2016": "LGA00002",
            "median_mortgage_repay_monthly": -5,
            "average_household_size": -2.5,
        },
        {
            "lga_code_2016": "X",
            "average_num_psns_per_bedroom": float("nan"),
            "average_household_size": float("inf"),
        },
        {
            "lga_code_2016": "",
            "average_num_psns_per_bedroom": 2147483647.5,
            "average_household_size": 0.49999,
        },
    ],
}


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from row tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def make_deliveries(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one delivery row per override of DEFAULT_ROW, with consecutive line numbers."""
    rows = [
        {**DEFAULT_ROW, "line_no": line_no, **override}
        for line_no, override in enumerate(overrides, start=1)
    ]
    return make_df(
        spark,
        [tuple(row[name] for name in DELIVERY_SCHEMA.names) for row in rows],
        DELIVERY_SCHEMA,
    )


def make_listing_csv(*overrides: dict, header: tuple[str, ...] = LISTING_HEADER) -> str:
    """Return listing CSV text with one record per override of DEFAULT_ROW."""
    records = [
        [{**DEFAULT_ROW, **override}.get(name.lower()) for name in header]
        for override in overrides
    ]
    return _csv_text([header, *records], "\n")


def make_edge_case_files(seed: int, count: int) -> dict[str, str]:
    """Generate listing files with shuffled, duplicate and missing columns, ragged rows and varied line endings."""
    rng = random.Random(seed)
    files = {
        "blank.csv": "\ufeff\r\n\n",
        "nothing.csv": "",
        "header.csv": make_listing_csv(),
        "notes.txt": "a,b\n1,2",
    }
    files |= {
        name: make_listing_csv({"listing_id": len(name)})
        for name in ("_x.csv", "../up.csv", "a b+%41é:*.csv")
    }
    for index in range(count):
        header = [
            *LISTING_HEADER,
            *rng.sample(["NOTE", "price", "PRICE", "a,b", ""], rng.randrange(3)),
        ]
        rng.shuffle(header)
        header = header[rng.random() < 0.15 :]
        records = [header]
        for row in (_make_edge_case_row(rng) for _ in range(rng.randrange(12))):
            fields = [row.get(name.lower(), "other") for name in header] + ["", "more"]
            records.append(
                fields[
                    : rng.choice(
                        [0, 1, 5, *[len(header)] * 6, len(header) + 1, len(header) + 2]
                    )
                ]
            )
        line_ending = rng.choice(["\n", "\r\n"])
        text = (
            rng.choice(["", "\ufeff"])
            + rng.choice(["", line_ending])
            + _csv_text(records, line_ending)
        )
        files[f"{index:02d}_odd.csv"] = rng.choice(
            [text, text.removesuffix(line_ending)]
        )
    return files


def make_edge_case_deliveries(seed: int) -> list[dict]:
    """Generate rows with low-cardinality keys, so duplicates, conflicts, late rows and rejected files are frequent."""
    rng = random.Random(seed)
    rows = []
    for delivery_date in (JUNE, JULY, date(2021, 1, 5), date(2021, 8, 3)):
        for name in (
            "odd_a.csv",
            "odd_B.csv",
            "ödd.txt",
            "_odd",
            *(f"odd_{index}.csv" for index in range(8)),
        ):
            for line_no in range(rng.choice([1, 2, 3, 40])):
                row = _make_edge_case_row(rng) | {
                    "delivery_date": delivery_date,
                    "source_file": name,
                    "line_no": line_no,
                }
                rows += [row] * rng.choice([1] * 15 + [2])
    return rows


def write_edge_case_sources(base_dir: str, output_dir: Path, seed: int) -> str:
    extra_rows = {
        **_EDGE_CASE_LOOKUP_ROWS,
        "listing_scrapes": make_edge_case_deliveries(seed),
        "listing_files": [
            {"file_name": name, "file_text": text}
            for name, text in make_edge_case_files(seed, 30).items()
        ],
    }
    for name in SOURCES:
        base_table = pq.read_table(f"{base_dir}/{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows[name], base_table.schema)
        pq.write_table(
            pa.concat_tables([extra_table, base_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_sources(
    base_dir: str,
    output_dir: Path,
    overrides: list[dict],
    lookups: dict[str, list[dict]],
) -> str:
    """Write only the given lookup rows and one scrape per override of DEFAULT_ROW, using the schemas in `base_dir`."""
    scrapes = [
        {**DEFAULT_ROW, "line_no": line_no, **override}
        for line_no, override in enumerate(overrides, start=1)
    ]
    for name, rows in {"listing_scrapes": scrapes, **lookups}.items():
        schema = pq.read_schema(f"{base_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_sources_without_listings(base_dir: str, output_dir: Path) -> str:
    for name in SOURCES:
        table = pq.read_table(f"{base_dir}/{name}.parquet")
        pq.write_table(
            table.slice(0, 0) if name.startswith("listing") else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_edge_case_row(rng: random.Random) -> dict:
    row = {
        name: rng.choice(_EDGE_CASE_VALUES.get(name, [DEFAULT_ROW[name]]))
        for name in LISTING_COLUMNS
    }
    valid_date = date(2020, 5, 1) + timedelta(
        days=15 * rng.randrange(30) + rng.randrange(2)
    )
    return row | {
        "scraped_date": (
            rng.choice(_EDGE_CASE_DATES)
            if rng.random() < 0.2
            else valid_date.isoformat()
        )
    }


def _csv_text(records: list, line_ending: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(records)
    return buffer.getvalue()
