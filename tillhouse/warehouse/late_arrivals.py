"""Late-arriving dimensions: facts with a missing account or customer use the unknown member until resolved.

Pending facts are stored in a separate partition, so a replay reads and rewrites only those rows.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import UNKNOWN_ID
from tillhouse.functions.calendar import date_key
from tillhouse.functions.columns import case_when
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.store import (
    TableStore,
    append_change,
    overwrite_partitions_change,
)
from tillhouse.warehouse.customer_history import UNKNOWN_LOCATION
from tillhouse.warehouse.dimensions import (
    append_customers_change,
    customer_members,
    with_current_keys,
)

FACT_TABLE = "fact_customer_transaction"
PENDING_COLUMN = "is_waiting"


def ensure_unknown_customer(store: TableStore, as_of: date) -> None:
    """Insert the unknown member into `dim_customer` if it does not exist."""
    unknown = create_small_dataframe(
        store.spark,
        [(None, "UNKNOWN", "UNKNOWN", UNKNOWN_LOCATION, UNKNOWN_LOCATION, None)],
        "customer_id long, first_name string, last_name string, city string, state string, date_of_birth date",
    )
    unknown_member = customer_members(unknown, as_of).select(
        F.lit(UNKNOWN_ID).cast("long").alias("customer_key"), "*"
    )
    store.commit(
        append_customers_change(
            store, store.absent("dim_customer", unknown_member, ["customer_key"])
        )
    )


def append_transactions(
    store: TableStore, transactions: DataFrame, accounts: DataFrame
) -> None:
    """Append all new transactions. For rows assigned to the unknown member, `first_gap` names the missing dimension."""
    incoming = transactions.select(
        "transaction_id",
        "account_id",
        date_key("transaction_date").alias("date_key"),
        "transaction_type",
        "amount",
    )
    new_facts = _assign_customer_keys(
        store, store.absent(FACT_TABLE, incoming, ["transaction_id"]), accounts
    )
    store.commit(
        append_change(
            FACT_TABLE, new_facts.withColumnRenamed("gap", "first_gap"), PENDING_COLUMN
        )
    )


def replay_pending_facts(store: TableStore, accounts: DataFrame) -> None:
    """Resolve customer keys for pending facts whose account and customer now exist. Other facts are unchanged."""
    facts = store.read(FACT_TABLE)
    pending = facts.where(F.col(PENDING_COLUMN) == 1).drop(
        "customer_id", "customer_key"
    )
    store.commit(
        overwrite_partitions_change(
            FACT_TABLE,
            _assign_customer_keys(store, pending, accounts).select(*facts.columns),
            PENDING_COLUMN,
            [1],
        )
    )


def _assign_customer_keys(
    store: TableStore, facts: DataFrame, accounts: DataFrame
) -> DataFrame:
    customer_lookup = with_current_keys(
        store, accounts.select("account_id", "customer_id"), ["customer"], "left"
    )
    is_pending = F.col("customer_key").isNull()
    return facts.join(customer_lookup, "account_id", "left").withColumns(
        {
            "gap": case_when(
                [(F.col("customer_id").isNull(), "account"), (is_pending, "customer")]
            ),
            "customer_id": F.when(is_pending, UNKNOWN_ID).otherwise(
                F.col("customer_id")
            ),
            "customer_key": F.coalesce("customer_key", F.lit(UNKNOWN_ID)),
            PENDING_COLUMN: is_pending.cast("int"),
        }
    )
