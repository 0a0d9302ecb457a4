"""Read source tables from the core system's export folder."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import configure
from tillhouse.sources.csv import read_csv_text, cast_to_schema
from tillhouse.sources.files import FileStore
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.schemas import SOURCE_SCHEMAS

log = logging.getLogger(__name__)


class BankTables:
    """Source tables read from `<name>.parquet`, falling back to `<name>.csv`. Either may be a file or a folder."""

    def __init__(self, spark: SparkSession, root: str):
        configure(spark)
        self.spark = spark
        self.files = FileStore.existing(spark, root)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema, e.g. `bank["accounts"]`."""
        schema = SOURCE_SCHEMAS[name]
        path = self._locate(name)
        if path.endswith(".parquet"):
            return self.spark.read.schema(schema).parquet(path)
        return cast_to_schema(
            read_csv_text(self.spark, path, schema.names), schema
        ).select(*schema.names)

    def has(self, name: str) -> bool:
        return self.files.exists(f"{name}.parquet") or self.files.exists(f"{name}.csv")

    def or_empty(self, name: str) -> DataFrame:
        return (
            self[name]
            if self.has(name)
            else create_small_dataframe(self.spark, [], SOURCE_SCHEMAS[name])
        )

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table without applying its declared schema, for use in schema validation."""
        path = self._locate(name)
        return (
            self.spark.read.parquet(path)
            if path.endswith(".parquet")
            else read_csv_text(self.spark, path)
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table's Parquet files as a stream that picks up new files as they arrive."""
        # Using a glob allows the path to be either a single file or a folder.
        return (
            self.spark.readStream.schema(SOURCE_SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(self.files.path(f"{{{name}.parquet}}"))
        )

    def _locate(self, name: str) -> str:
        for file_name in (f"{name}.parquet", f"{name}.csv"):
            if self.files.exists(file_name):
                return self.files.path(file_name)
        raise FileNotFoundError(f"{self.files.root} has no table {name}")


def find_complete_source(
    spark: SparkSession, roots: Sequence[str], required_tables: Sequence[str]
) -> BankTables:
    """Return the first source in `roots` that contains all the required tables."""
    for root in roots:
        bank = BankTables(spark, root) if FileStore(spark, root).exists("") else None
        if missing := [
            name for name in required_tables if not (bank and bank.has(name))
        ]:
            log.warning(
                "Passing over source %s, which lacks %s", root, ", ".join(missing)
            )
        else:
            log.info("Reading from source %s", root)
            return bank
    raise FileNotFoundError(
        f"None of {list(roots)} holds all of {list(required_tables)}"
    )
