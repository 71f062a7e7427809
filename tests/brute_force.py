"""Brute-force reference implementations for logic that has no reference SQL query."""

import csv
import io
from collections.abc import Iterable

from hostmart.schema import LISTING_HEADER


def parse_csv_records(text: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]


def parse_listing_records(file_name: str, text: str) -> list[tuple]:
    header, *records = parse_csv_records(text) or [[]]
    if not file_name.endswith(".csv") or not set(LISTING_HEADER) <= set(header):
        return []
    return [
        (
            file_name,
            row_number,
            *(
                (record + [""] * len(header))[header.index(name)] or "NaN"
                for name in LISTING_HEADER
            ),
        )
        for row_number, record in enumerate(records, start=1)
        if len(record) <= len(header)
    ]


def file_audit(file_name: str, text: str) -> tuple:
    header, *records = parse_csv_records(text) or [[]]
    if not file_name.endswith(".csv"):
        return file_name, "ignored", None, None, 0, 0
    if not records:
        return file_name, "empty", None, None, 0, 0
    missing = sorted(set(LISTING_HEADER) - set(header))
    extra = sorted(set(header) - set(LISTING_HEADER))
    status = "missing_columns" if missing else "ok"
    return (
        file_name,
        status,
        ",".join(missing),
        ",".join(extra),
        len(records),
        len(parse_listing_records(file_name, text)),
    )


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    previous_row[j + 1] + 1,
                    current_row[j] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def nearest_word(
    name: str, words: Iterable[str], max_distance: int
) -> tuple[str | None, int | None]:
    candidates = (word for word in words if abs(len(word) - len(name)) <= max_distance)
    distance, word = min(
        ((edit_distance(name, word), word) for word in candidates), default=(99, None)
    )
    return (word, distance) if distance <= max_distance else (None, None)
