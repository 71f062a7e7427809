"""Warehouse directory layout: `<location>/<layer>/<table>`."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hostmart.schema import RAW_SCHEMAS
from hostmart.sources.scratch import new_scratch_path
from hostmart.sources.stored_table import StoredTable


@dataclass(frozen=True)
class Warehouse:
    """Entry point for the tables under a root location. Each call opens the latest committed version."""

    spark: SparkSession
    location: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space for a standalone run."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.location}/{layer}/{name}", schema, partition_by
        )

    def raw(self, name: str) -> StoredTable:
        """Open one of the five raw tables. Before its first load, it reads as empty with its declared schema."""
        return self.table(
            "raw",
            name,
            RAW_SCHEMAS[name],
            "scrape_month" if name == "listing" else None,
        )
