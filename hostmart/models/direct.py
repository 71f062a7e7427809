"""Models computed directly from a source directory, for runs without a warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hostmart.conventions import LEGACY_CONVENTIONS, Conventions
from hostmart.ingest.listings import (
    deduplicate_deliveries,
    to_raw_listing_text,
    materialize_deduplicated_deliveries,
)
from hostmart.ingest.lookups import cast_to_raw_schema
from hostmart.models.catalog import MODELS, RAW_PREFIX, DerivedModels
from hostmart.schema import LISTING_TYPE_COLUMNS
from hostmart.sources.source_files import DELIVERIES, read_table
from hostmart.sources.warehouse import Warehouse

# Raw columns required for host weights, mart revenue, all mart measures and the fact table, respectively.
WEIGHT_INPUTS = ("host_id", "host_neighbourhood", "host_is_superhost")
REVENUE_INPUTS = (
    *WEIGHT_INPUTS,
    "listing_neighbourhood",
    "price",
    "has_availability",
    "availability_30",
)
MEASURE_INPUTS = (*REVENUE_INPUTS, "review_scores_rating")
FACT_INPUTS = (
    "host_id",
    "listing_neighbourhood",
    *LISTING_TYPE_COLUMNS,
    "price",
    "delivery_date",
)


class DirectModels(DerivedModels):
    """Raw tables and models equivalent to a full load of the sources in `data_dir`.

    If a run scans the listings more than once, pass the raw columns it needs as `shared`. Deliveries are then
    deduplicated once, keeping the first arrival, and only those columns are materialized. Reading any other
    column raises an error instead of returning nulls.
    If a run scans many columns once, pass them as `used` so that they are packed for the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        shared: Sequence[str] = (),
        conventions: Conventions = LEGACY_CONVENTIONS,
        used: Sequence[str] = (),
    ) -> None:
        super().__init__({}, conventions)
        self._spark = spark
        self._data_dir = data_dir
        self._shared = shared
        self._used = used

    def publish(self, name: str) -> DataFrame:
        """Publish a model to a temporary warehouse and return the published DataFrame."""
        return MODELS[name].publish(
            Warehouse.temporary(self._spark), self.inputs_of(name), self.conventions
        )

    def _find(self, name: str) -> DataFrame:
        if name in MODELS:
            return super()._find(name)
        if name == "raw_listing":
            return self._raw_listing()
        source = name.removeprefix(RAW_PREFIX)
        return cast_to_raw_schema(
            read_table(self._spark, self._data_dir, source), source
        )

    def _raw_listing(self) -> DataFrame:
        deliveries = read_table(self._spark, self._data_dir, DELIVERIES)
        if not self._shared:
            return deduplicate_deliveries(deliveries, self._used)
        materialized = materialize_deduplicated_deliveries(deliveries, self._shared)
        available_columns = materialized.columns
        return materialized.selectExpr(
            *(
                (
                    name
                    if name in available_columns
                    else f"CAST(raise_error('{name} is not a shared column') AS {dtype}) AS {name}"
                )
                for name, dtype in to_raw_listing_text(deliveries).dtypes
            )
        )
