"""Catalog of warehouse models: their layers, dependencies and materializations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from hostmart.conventions import LEGACY_CONVENTIONS, Conventions
from hostmart.models import bronze, marts, silver, snapshot, star
from hostmart.session import run_concurrently
from hostmart.sources.stored_table import StoredTable
from hostmart.sources.warehouse import Warehouse

RAW_PREFIX = "raw_"
SNAPSHOT = "listing_snapshot"


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse table or view.

    inputs: upstream models, or raw tables as raw_<table>, in the argument order of `transform`.
    rejects: extracts rejected records from the first input for the quarantine table of the same name.
    row_wise: each row derives from a single raw listing row, so incremental loads are append-only.
    """

    name: str
    layer: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]
    kind: str = "table"
    rejects: Callable[[DataFrame], DataFrame] | None = None
    row_wise: bool = False
    takes_conventions: bool = False

    @property
    def view_name(self) -> str:
        """The Spark SQL view name: the model name, prefixed with its layer if it is not already."""
        return (
            self.name
            if self.name.startswith(self.layer)
            else f"{self.layer}_{self.name}"
        )

    def tables(self, warehouse: Warehouse) -> list[StoredTable]:
        """Return the model's table, followed by its quarantine table if it has one."""
        layers = [self.layer, "quarantine"] if self.rejects else [self.layer]
        return [warehouse.table(layer, self.name) for layer in layers]

    def rows(self, inputs: Sequence[DataFrame], conventions: Conventions) -> DataFrame:
        """Apply the model's transform to the inputs without writing the result."""
        return (
            self.transform(*inputs, conventions)
            if self.takes_conventions
            else self.transform(*inputs)
        )

    def publish(
        self,
        warehouse: Warehouse,
        inputs: Sequence[DataFrame],
        conventions: Conventions,
        label: str | None = None,
        append: bool = False,
    ) -> DataFrame:
        """Replace the model's view or tables, or append to the tables, and return the published DataFrame."""
        df = self.rows(inputs, conventions)
        if self.kind == "view":
            df.createOrReplaceTempView(self.view_name)
            return df
        tables = self.tables(warehouse)
        outputs = [df, self.rejects(inputs[0])] if self.rejects else [df]
        write = StoredTable.append if append else StoredTable.replace
        run_concurrently(
            warehouse.spark,
            *(
                partial(write, *write_args, label)
                for write_args in zip(tables, outputs)
            ),
        )
        return tables[0].read()


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _build_snapshot_from_raw(raw: DataFrame) -> DataFrame:
    return snapshot.listing_snapshot(bronze.select_dated_rows(raw))


def _define_mart(
    name: str, inputs: tuple[str, ...], transform: Callable[..., DataFrame]
) -> Model:
    return Model(name, "gold", inputs, transform, kind="view", takes_conventions=True)


# Each model must be listed after all of its inputs.
_MODELS_IN_DEPENDENCY_ORDER = (
    Model(
        "bronze_listing",
        "bronze",
        ("raw_listing",),
        bronze.bronze_listing,
        rejects=bronze.undated_rows,
        row_wise=True,
    ),
    Model(
        "bronze_suburb",
        "bronze",
        ("raw_lga_suburbs",),
        bronze.bronze_suburb,
        takes_conventions=True,
    ),
    Model("bronze_lga_codes", "bronze", ("raw_lga_codes",), _identity),
    Model("bronze_census_g01", "bronze", ("raw_census_g01",), _identity),
    Model("bronze_census_g02", "bronze", ("raw_census_g02",), _identity),
    Model(SNAPSHOT, "silver", ("raw_listing",), _build_snapshot_from_raw),
    Model(
        "silver_listing",
        "silver",
        ("bronze_listing", "bronze_lga_codes"),
        silver.silver_listing,
        rejects=partial(silver.malformed_cells, readers=silver.NUMERIC_PARSERS),
        row_wise=True,
        takes_conventions=True,
    ),
    Model(
        "silver_host",
        "silver",
        ("bronze_listing", "raw_lga_suburbs", "bronze_lga_codes"),
        silver.silver_host,
        rejects=partial(silver.malformed_cells, readers=silver.HOST_PARSERS),
        row_wise=True,
    ),
    Model("dim_listing", "gold", ("silver_listing",), _identity, row_wise=True),
    Model("dim_host", "gold", ("silver_host",), _identity, row_wise=True),
    Model(
        "dim_lga",
        "gold",
        ("bronze_census_g01", "bronze_census_g02", "bronze_lga_codes"),
        star.dim_lga,
    ),
    Model("dim_property_type", "gold", (SNAPSHOT,), star.dim_property_type),
    Model("dim_room_type", "gold", ("bronze_listing",), star.dim_room_type),
    Model("dim_suburb", "gold", ("bronze_suburb", "bronze_lga_codes"), star.dim_suburb),
    Model(
        "fact_listing",
        "gold",
        ("dim_listing", "dim_property_type", "dim_room_type"),
        star.fact_listing,
    ),
    _define_mart(
        "mart_listing_neighbourhood",
        ("dim_listing", "dim_host"),
        marts.mart_listing_neighbourhood,
    ),
    _define_mart(
        "mart_property_type", ("dim_listing", "dim_host"), marts.mart_property_type
    ),
    _define_mart(
        "mart_host_neighbourhood",
        ("dim_host", "fact_listing"),
        marts.mart_host_neighbourhood,
    ),
)
MODELS = {model.name: model for model in _MODELS_IN_DEPENDENCY_ORDER}


class DerivedModels(dict[str, DataFrame]):
    """Mapping of model names to DataFrames. Missing models are derived lazily from the `precomputed` ones."""

    def __init__(
        self,
        precomputed: Mapping[str, DataFrame],
        conventions: Conventions = LEGACY_CONVENTIONS,
    ) -> None:
        super().__init__(precomputed)
        self.conventions = conventions

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self._find(name)
        return self[name]

    def inputs_of(self, name: str) -> list[DataFrame]:
        return [self[source] for source in MODELS[name].inputs]

    def _find(self, name: str) -> DataFrame:
        return MODELS[name].rows(self.inputs_of(name), self.conventions)
