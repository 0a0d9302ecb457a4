"""Customer PII erasure for the stored customer master and its change history.

A data subject's rows keep their IDs, city and state to preserve referential integrity and regional totals; the PII
columns are set to null. The `erasures` table tracks every subject, so late-arriving rows are redacted before writing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.governance.retention import write_folders_to_erase
from tillhouse.operators.joins import lookup_join
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import BankTables
from tillhouse.sources.frames import union_all
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.store import BUCKET, TableChange, TableStore, overwrite_change

ERASED_TABLES = ("customers", "customer_changes")
PII_COLUMNS = ("first_name", "last_name", "email", "phone", "address", "date_of_birth")


def load_and_erase(bank: BankTables, store: TableStore, requests: DataFrame) -> None:
    """Atomically load new source rows and erase the PII of the customers in `requests`.

    Only buckets with a new or newly erased row are rewritten. Folders that still contain superseded rows on disk are
    listed in `folders_to_erase`.
    """
    requested = requests.select("customer_id", F.col("requested_at").alias("erased_at"))
    customer_dfs = [
        bank["customers"],
        *([store.read("customers")] if store.has("customers") else []),
    ]
    subjects = requested.join(
        union_all(df.select("customer_id") for df in customer_dfs),
        "customer_id",
        "left_semi",
    )
    subjects = subjects.unionByName(store.read_or_empty("erasures", requested.schema))

    def build_upsert(table: str) -> TableChange:
        key_cols = bank[table].columns[:1]
        erasures = store.read("erasures")
        df = store.absent(table, bank[table].distinct(), key_cols)
        if store.has(table):
            stored = lookup_join(
                store.read(table),
                erasures.toDF("customer_id", "due"),
                ["customer_id"],
                "inner",
            )
            df = df.unionByName(
                stored.where(~F.col("erased_at").eqNullSafe(F.col("due"))).select(
                    *df.columns
                )
            )
        df = store.bucketed(
            table, _redact_pii(df, erasures), key_cols[0], bank[table].count()
        )
        return store.upserting(table, df, key_cols, BUCKET)

    with store.transaction():
        store.commit(
            overwrite_change(
                "erasures",
                subjects.groupBy("customer_id").agg(
                    F.min("erased_at").alias("erased_at")
                ),
            )
        )
        store.commit(*map_concurrently(store.spark, build_upsert, ERASED_TABLES))
        write_folders_to_erase(store, ERASED_TABLES)


def stored_rows(store: TableStore) -> DataFrame:
    """Union both tables under a common schema, filling missing PII columns with null."""

    def read_aligned(table: str) -> DataFrame:
        source_cols = SOURCE_SCHEMAS[table].names
        pii_cols = [
            name if name in source_cols else F.lit(None).alias(name)
            for name in PII_COLUMNS
        ]
        id_cols = (
            F.lit(table).alias("table_name"),
            F.col(source_cols[0]).alias("row_id"),
            "customer_id",
        )
        return store.read(table).select(
            *id_cols, *pii_cols, "city", "state", "is_erased", "erased_at"
        )

    return union_all(map(read_aligned, ERASED_TABLES))


def _redact_pii(df: DataFrame, erasures: DataFrame) -> DataFrame:
    is_erased = F.col("erased_at").isNotNull()
    output_cols = [
        F.when(~is_erased, F.col(name)).alias(name) if name in PII_COLUMNS else name
        for name in df.columns
    ]
    return lookup_join(df, erasures, ["customer_id"]).select(
        *output_cols, is_erased.alias("is_erased"), "erased_at"
    )
