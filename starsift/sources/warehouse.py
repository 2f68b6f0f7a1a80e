"""The two warehouse tables: banks, and the reviews that reference them."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from starsift import schemas
from starsift.sources import files
from starsift.sources.stored import StoredTable
from starsift.sources.tables import table_path

TABLES = ("banks", "reviews")


class Warehouse:
    """The warehouse tables under one directory.

    Reviews are clustered by bank and date, so filtering on either skips unrelated row groups. After an initial load,
    a rebuild or a compaction they are also partitioned by bank.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.banks = StoredTable(
            spark, files.join(folder, "banks"), schemas.BANKS, ["bank_id"]
        )
        self.reviews = StoredTable(
            spark,
            files.join(folder, "reviews"),
            schemas.REVIEWS,
            ["review_id"],
            cluster_by=["bank_id", "review_date"],
        )

    def create_tables(self) -> None:
        """Create any missing tables."""
        self.banks.create()
        self.reviews.create()

    def drop_tables(self) -> None:
        """Drop both tables, reviews first, so that a failure in between leaves no orphaned reviews."""
        self.reviews.drop()
        self.banks.drop()

    def require_tables(self) -> None:
        """Raise if either table is missing, so that a mistyped path is not treated as an empty warehouse."""
        if not (self.banks.exists() and self.reviews.exists()):
            raise FileNotFoundError(f"no warehouse in {self.folder}")


def open_working_copy(
    spark: SparkSession, data_dir: str, folder: str, tables: Sequence[str] = TABLES
) -> Warehouse:
    """Open the warehouse in ``folder``, shallow-cloning missing tables from ``data_dir`` without copying data."""
    warehouse = Warehouse(spark, folder)
    for name in tables:
        table = getattr(warehouse, name)
        if not table.exists():
            table.start_from(table_path(data_dir, name))
    return warehouse
