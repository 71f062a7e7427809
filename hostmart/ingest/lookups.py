"""Load the census and geography lookup tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, count, lit, sha2, struct, substring, to_json
from pyspark.sql.types import IntegerType

from hostmart.errors import LoadRefusedError
from hostmart.functions.arithmetic import COUNT_TYPE
from hostmart.functions.parsing import nearest_int
from hostmart.operators.keys import find_primary_key_violations
from hostmart.schema import CENSUS_KEY, RAW_SCHEMAS, require_columns
from hostmart.session import run_concurrently
from hostmart.sources.filesystem import FileSystem
from hostmart.sources.landing_folder import new_archive_folder
from hostmart.sources.source_files import find_source, read_source
from hostmart.sources.warehouse import Warehouse

CENSUS_TABLES = ("census_g01", "census_g02")
GEOGRAPHY_TABLES = ("lga_codes", "lga_suburbs")
LOOKUP_TABLES = (*CENSUS_TABLES, *GEOGRAPHY_TABLES)

# The suburb mapping has no primary key.
_PRIMARY_KEYS = {
    "census_g01": CENSUS_KEY,
    "census_g02": CENSUS_KEY,
    "lga_codes": "lga_code",
}
_MAX_KEYS_IN_ERROR = 5


def cast_to_raw_schema(source: DataFrame, name: str) -> DataFrame:
    """Cast a lookup source to its raw table schema, rounding measures to integers and leaving strings unchanged."""
    schema = RAW_SCHEMAS[name]
    require_columns(source, schema.names, name)
    dtypes = dict(source.dtypes)
    columns_to_round = (
        field.name
        for field in schema
        if field.dataType == IntegerType() and dtypes.get(field.name) != "int"
    )
    return source.withColumns(
        {column: nearest_int(column) for column in columns_to_round}
    ).to(schema)


@dataclass(frozen=True)
class LookupLoad:
    """A validated lookup source. Its status is 'loaded', 'already_loaded' (by an earlier run) or 'empty'."""

    table: str
    file_name: str
    status: str
    rows: DataFrame
    rows_loaded: int
    digest: str


def load_lookup_tables(
    warehouse: Warehouse,
    folder: str,
    table_names: Sequence[str] = LOOKUP_TABLES,
    archive: bool = False,
) -> list[LookupLoad]:
    """Append each `<name>.parquet` or `<name>.csv` in a folder to its raw table and return a result per source found.

    All sources are validated before any write, so a rejected source leaves every table unchanged. Missing or empty
    sources load nothing. Each table records a content digest per load, so identical data is skipped even if it was
    touched, copied or reordered. If `archive` is set, stored sources are then moved to the archive folder.
    """
    validated = run_concurrently(
        warehouse.spark,
        *(partial(_validate_source, warehouse, folder, name) for name in table_names),
    )
    loads = list(filter(None, validated))
    run_concurrently(
        warehouse.spark,
        *(
            partial(_append_lookup_rows, warehouse, *source)
            for source in zip(table_names, validated)
        ),
    )
    fs = FileSystem(warehouse.spark, folder)
    archive_folder = new_archive_folder(folder)
    for load in loads:
        if archive and load.status != "empty":
            fs.move(f"{folder}/{load.file_name}", f"{archive_folder}/{load.file_name}")
    return loads


def load_lookup_table(
    warehouse: Warehouse, folder: str, name: str, archive: bool = False
) -> None:
    """Load a single source; see `load_lookup_tables`."""
    load_lookup_tables(warehouse, folder, [name], archive)


def export_lookup_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a lookup table as the source `<name>.csv`, preserving whitespace."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(f"{folder}/{name}.csv", header=True, escape='"', **whitespace_options)


def unpivot_census_table(df: DataFrame, name: str) -> DataFrame:
    """Unpivot a wide census table to one row per area and measure."""
    unpivoted = df.unpivot(CENSUS_KEY, None, "measure", "value")
    return unpivoted.select(lit(name).alias("source_table"), "*")


def _validate_source(warehouse: Warehouse, folder: str, name: str) -> LookupLoad | None:
    if (path := find_source(warehouse.spark, folder, name)) is None:
        return None
    table = warehouse.raw(name)
    df = cast_to_raw_schema(read_source(warehouse.spark, path, RAW_SCHEMAS[name]), name)
    row_hash = conv(substring(sha2(to_json(struct("*")), 256), 1, 16), 16, 10).cast(
        COUNT_TYPE
    )
    row_count, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    digest = f"{row_count} rows that hash to {hash_sum}"
    status = (
        "empty"
        if not row_count
        else "already_loaded" if table.has_write(digest) else "loaded"
    )
    if status == "loaded" and name in _PRIMARY_KEYS:
        _validate_primary_key(df.unionByName(table.read()), _PRIMARY_KEYS[name], path)
    return LookupLoad(
        name,
        path.rpartition("/")[2],
        status,
        df,
        row_count if status == "loaded" else 0,
        digest,
    )


def _append_lookup_rows(
    warehouse: Warehouse, name: str, load: LookupLoad | None
) -> None:
    table = warehouse.raw(name)
    table.create()
    if load and load.status == "loaded":
        table.append(load.rows, load.digest)


def _validate_primary_key(df: DataFrame, key: str, source_path: str) -> None:
    if invalid_keys := [
        row[key]
        for row in find_primary_key_violations(df, key).take(_MAX_KEYS_IN_ERROR)
    ]:
        raise LoadRefusedError(
            f"{source_path}: {key} is null, repeated or stored already, for example {invalid_keys}"
        )
