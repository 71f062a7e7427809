"""Parse CSV files into numbered records, resolving columns from each file's header.

Spark's CSV reader binds columns by position for a whole directory, cannot distinguish too few fields from too many,
and reads each multiline file in a single task. That makes it unsuitable for a landing directory, so records are
parsed with SQL expressions here. The dialect uses comma delimiters, LF or CRLF line endings, and double quotes around
fields containing commas, line breaks or doubled quotes. A byte order mark and empty lines are ignored. An opening
quote is recognised only at the start of a field, and an unclosed quote causes the whole file to be skipped.

The result has one row per record plus one metadata row per file (record_no 0):
    file_name, record_no
    header       the file's column names, on row 0 only; null for a file with no records
    has_columns  whether the header contains every requested column
    is_broken    whether the file was skipped because of an unclosed quote
    values       a struct of the requested columns; null if one is missing or the record has too many fields
    too_wide     the raw record, if it has too many fields
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_UNQUOTED_RECORD = r'[^"\r\n]*+'
_RECORD = rf"({_UNQUOTED_RECORD}|{_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
ENDS_INSIDE_QUOTES = rf"(?:{_FIELD},)*+{_OPEN_QUOTED_FIELD}"


def parse_csv_texts(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse (file_name, file_text) rows into CSV records without a shuffle."""
    text = regexp_replace("file_text", "\\A\ufeff", "")
    splits_df = files_df.withColumns(
        {"file_text": text, "earlier": lit(0), "is_broken": lit(False)}
    )
    return parse_csv_splits(splits_df, columns)


def parse_csv_splits(splits_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse (file_name, file_text, earlier, is_broken) rows into CSV records without a shuffle.

    Each split contains complete records and begins with its file's header. `earlier` is the number of records in
    the preceding splits, including the header.
    """
    records = array_remove(regexp_extract_all("file_text", lit(_RECORD)), "")
    last_record = coalesce(try_element_at("records", lit(-1)), lit(""))
    splits_df = (
        splits_df.select("file_name", "earlier", "is_broken", records.alias("records"))
        .withColumn(
            "is_broken",
            col("is_broken") | last_record.rlike(rf"\A{ENDS_INSIDE_QUOTES}\z"),
        )
        .withColumn("records", when(~col("is_broken"), col("records")))
    )
    record_no = coalesce("position", lit(0)) + greatest(col("earlier") - 1, lit(0))
    records_df = (
        _with_column_positions(splits_df, get("records", 0), columns)
        .select("*", posexplode_outer("records").alias("position", "record"))
        .filter("earlier = 0 OR position > 0")
    )
    return _with_values(
        records_df.withColumn("record_no", record_no.cast("bigint")), columns
    )


def format_csv_line(columns: Sequence[str]) -> Column:
    """Format a newline-terminated CSV record, quoting all fields if any needs it. Nulls become empty fields."""
    field_exprs = [f"ifnull(string(`{name}`), '')" for name in columns]
    unquoted = F.expr(f"concat_ws(',', {', '.join(field_exprs)})")
    escaped = ", ".join(f"""replace({expr}, '"', '""')""" for expr in field_exprs)
    quoted = F.expr(f"""concat('"', concat_ws('","', {escaped}), '"')""")
    can_omit_quotes = unquoted.rlike(
        rf'\A(?:[^",\r\n]*+,){{{len(columns) - 1}}}[^",\r\n]*+\z'
    )
    return concat(when(can_omit_quotes, unquoted).otherwise(quoted), lit("\n"))


def _with_column_positions(
    splits_df: DataFrame, header_record: Column, columns: Sequence[str]
) -> DataFrame:
    """Add the parsed header and the index of each requested column, computed once per split."""
    positions = transform(
        lit(list(columns)), lambda name: array_position("header", name).cast("int") - 1
    )
    return (
        splits_df.withColumn("header", _split_fields(header_record))
        .withColumns({"positions": positions, "width": size("header")})
        .withColumn("has_columns", coalesce(array_min("positions") >= 0, lit(False)))
    )


def _with_values(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = struct(
        *(
            F.expr(f"get(fields, get(positions, {i})) AS `{name}`")
            for i, name in enumerate(columns)
        )
    )
    is_data = col("has_columns") & (col("record_no") > 0)
    has_valid_width = size("fields") <= col("width")
    return records_df.withColumn("fields", _split_fields(col("record"))).select(
        "file_name",
        "record_no",
        when(col("record_no") == 0, col("header")).alias("header"),
        "has_columns",
        "is_broken",
        when(is_data & has_valid_width, values).alias("values"),
        when(is_data & ~has_valid_width, col("record")).alias("too_wide"),
    )


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
