"""Standalone data quality checks over the sources in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from hostmart.models.direct import FACT_INPUTS, WEIGHT_INPUTS, DirectModels
from hostmart.models.silver import ALL_PARSERS, malformed_cells
from hostmart.quality import deliveries, layers, links, places
from hostmart.sources.scratch import materialize
from hostmart.sources.source_files import DELIVERIES, read_table
from hostmart.sources.warehouse import Warehouse


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, duplicate, conflicting and rejected rows of each delivered file."""
    return deliveries.build_load_ledger(read_table(spark, data_dir, DELIVERIES))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or incomplete keys in the deliveries."""
    return deliveries.find_key_violations(read_table(spark, data_dir, DELIVERIES))


def delivery_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct values and maximum length per delivery and column."""
    return deliveries.profile_columns(read_table(spark, data_dir, DELIVERIES))


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarantine table of raw values that fail date or numeric parsing."""
    malformed_df = malformed_cells(
        DirectModels(spark, data_dir, used=tuple(ALL_PARSERS))["raw_listing"]
    )
    return (
        Warehouse.temporary(spark)
        .table("quarantine", "malformed_values")
        .replace(malformed_df)
    )


def model_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the uniqueness of each model's declared key."""
    return layers.model_key_audit(
        DirectModels(spark, data_dir, shared=FACT_INPUTS + WEIGHT_INPUTS)
    )


def star_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows matching zero, one or multiple parent rows for each foreign key in the star schema."""
    models = DirectModels(spark, data_dir, shared=FACT_INPUTS + WEIGHT_INPUTS)
    models["fact_listing"] = materialize(models["fact_listing"])
    return links.star_link_audit(models)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts across layers."""
    return layers.layer_reconciliation(
        DirectModels(spark, data_dir, shared=FACT_INPUTS + WEIGHT_INPUTS)
    )


def unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbourhood names with no match in the geography tables."""
    models = DirectModels(spark, data_dir)
    return places.find_unmatched_places(
        models["bronze_listing"], models["raw_lga_suburbs"], models["raw_lga_codes"]
    )


def place_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely suburb for each unmatched host neighbourhood."""
    models = DirectModels(spark, data_dir)
    return places.suggest_place_names(
        models["bronze_listing"], models["raw_lga_suburbs"], models["raw_lga_codes"]
    )


def ambiguous_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate suburbs in the mapping table and report the resulting fan-out of host rows."""
    models = DirectModels(spark, data_dir)
    return places.find_ambiguous_suburbs(
        models["bronze_listing"], models["raw_lga_suburbs"]
    )
