"""Sequence anomaly detection using a per-customer Markov chain over transaction states."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.analytics.facts import Facts
from tillhouse.analytics.fraud import TIME_ORDER
from tillhouse.domain import TRANSACTION_TYPES
from tillhouse.functions.columns import count_true
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.windows import with_trailing_window
from tillhouse.workspace import materialize

# Inclusive lower bound of each amount bucket.
AMOUNT_BUCKETS = {"small": 0, "medium": 100, "large": 1_000, "very large": 9_000}

# A state is a transaction type and amount bucket. Unknown types map to "Other", giving twenty states.
TRANSACTION_STATES = [
    f"{txn_type}, {bucket}"
    for txn_type in ("Other", *TRANSACTION_TYPES)
    for bucket in AMOUNT_BUCKETS
]

# Weight of the bank-wide prior, as a pseudocount of transitions. Short histories shrink toward the prior.
GLOBAL_PRIOR_WEIGHT = 5


def transaction_state_index() -> Column:
    """Return a transaction's index in `TRANSACTION_STATES`."""
    type_index = F.array_position(
        F.lit(list(TRANSACTION_TYPES)), F.col("transaction_type")
    ).cast("int")
    return (
        type_index * len(AMOUNT_BUCKETS)
        + count_true(F.abs("amount") >= bound for bound in AMOUNT_BUCKETS.values())
        - 1
    )


def score_transitions(facts: Facts, max_probability: float = 0.001) -> DataFrame:
    """Return each transaction except a customer's first, with its transition probability from the previous state.

    Customer counts are leave-one-out, so a transition does not count toward its own frequency.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"previous_step": F.lag("step").over(window)}

    states = facts.rows().select(
        "customer_id", *TIME_ORDER, "amount", transaction_state_index().alias("step")
    )
    transitions = with_trailing_window(
        states, ["customer_id"], TIME_ORDER, 1, build_lag_columns, facts.size_estimate()
    )
    transitions = materialize(transitions.dropna(subset="previous_step"))
    return lookup_join(
        transitions,
        _compute_transition_probabilities(transitions),
        ["customer_id", "previous_step", "step"],
    ).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount",
        *(
            F.get(F.lit(TRANSACTION_STATES), name).alias(name)
            for name in ("previous_step", "step")
        ),
        "step_probability",
        F.log2(1 / F.col("step_probability")).alias("surprise_bits"),
        (F.col("step_probability") <= max_probability).alias("is_anomaly"),
    )


def _compute_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute per-customer transition probabilities, smoothed with the bank-wide prior.

    With twenty states, each window partition has at most 20 rows and the broadcast prior at most 400.
    """
    customer_counts = transitions.groupBy("customer_id", "previous_step", "step").agg(
        F.count("*").alias("times")
    )
    prior_probability = F.col("count") / F.sum("count").over(
        Window.partitionBy("previous_step")
    )
    prior = (
        transitions.groupBy("previous_step", "step")
        .count()
        .withColumn("bank_share", prior_probability)
    )
    other_count = (
        F.sum("times").over(Window.partitionBy("customer_id", "previous_step")) - 1
    )
    probability = (F.col("times") - 1 + GLOBAL_PRIOR_WEIGHT * F.col("bank_share")) / (
        other_count + GLOBAL_PRIOR_WEIGHT
    )
    return customer_counts.join(F.broadcast(prior), ["previous_step", "step"]).select(
        "customer_id", "previous_step", "step", probability.alias("step_probability")
    )
