"""Parallel payment settlement, with results identical to processing requests sequentially.

A rejected payment leaves funds available for later payments and does not credit its payee, so in principle every
request depends on all earlier ones. In practice few do. Running sums give lower and upper bounds on a payer's balance
at each point, which resolves most payments in parallel, even for high-volume accounts. Only unresolved payments are
replayed sequentially, one task-sized batch per connected component of payers at a time. Each replay tightens the
bounds for later payments and splits large components.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import case_when
from tillhouse.functions.money import MONEY_TOTAL, amount_if
from tillhouse.ledger.replay import REQUEST_ORDER, replay_earliest
from tillhouse.operators.joins import with_parent_flag
from tillhouse.operators.windows import running_sum, with_running_aggregates
from tillhouse.sources.frames import union_all
from tillhouse.workspace import materialize_with_count, materialize_with_metrics


def settle(requests: DataFrame) -> DataFrame:
    """Add `is_settled` and the requesting account's `balance_after` to each request.

    A request moves a positive `amount` from `payer` to `payee`. The cash side of a request is null, and both sides are
    null for ineligible requests. A non-null payer is the request's `account_id`, whose opening balance is `balance`.
    """
    requests, request_count = materialize_with_count(requests)
    is_eligible = F.coalesce("payer", "payee").isNotNull()
    moves = requests.where(is_eligible).select(
        *REQUEST_ORDER,
        "payer",
        "payee",
        "amount",
        F.col("balance").alias("funds"),
        F.when(F.col("payer").isNull(), True).alias("is_funded"),
    )
    resolved = with_parent_flag(
        requests, "request_id", _find_unfunded_ids(moves, request_count), "has_bounced"
    )
    resolved = resolved.select(
        *requests.columns, (is_eligible & ~F.col("has_bounced")).alias("is_settled")
    )
    return _with_balance_after(resolved, request_count)


def _find_unfunded_ids(moves: DataFrame, move_count: int) -> DataFrame:
    """Return the request IDs of payments with insufficient funds."""
    is_funded = F.col("is_funded")
    unfunded_dfs = []
    metrics = {"moves": move_count}
    not_rejected = is_funded | is_funded.isNull()
    # The second running-sum pass removes payments resolved by the first, so that replay is limited to unresolved ones.
    for should_replay in cycle([False, False, True]):
        row_count = metrics["moves"]
        updated = (
            replay_earliest(moves, row_count, metrics["transfers"] > 0)
            if should_replay
            else _narrow(moves, row_count)
        )
        moves, metrics = materialize_with_metrics(
            updated,
            moves=F.count_if(not_rejected),
            transfers=F.count("payee"),
            in_doubt=F.count_if(is_funded.isNull()),
        )
        unfunded_dfs.append(moves.where(~is_funded).select("request_id"))
        if not metrics["in_doubt"]:
            return union_all(unfunded_dfs)
        moves = moves.where(not_rejected)


def _narrow(moves: DataFrame, move_count: int) -> DataFrame:
    """Apply funded payments to the `funds` of unresolved ones, and return the latter, resolved where possible.

    A payment is funded if the payer can cover it even when every earlier unresolved debit succeeds and every
    unresolved credit fails. It is rejected if the payer cannot cover it even in the opposite case.
    """
    amount = F.col("amount")
    is_unresolved = F.col("is_funded").isNull()
    is_debit = F.col("side") == 0
    legs = moves.select(
        "*", F.posexplode(F.array("payer", "payee")).alias("side", "account")
    ).dropna(subset="account")
    running_sums = {
        "moved": running_sum(
            amount_if(~is_unresolved, F.when(is_debit, -amount).otherwise(amount))
        ),
        "may_lose": running_sum(amount_if(is_unresolved & is_debit)),
        "may_gain": running_sum(amount_if(is_unresolved & ~is_debit)),
    }
    funds = (F.col("funds") + F.col("moved")).cast(MONEY_TOTAL)
    is_funded = case_when(
        [
            (funds >= F.col("may_lose"), True),
            (funds + F.col("may_gain") < amount, False),
        ]
    )
    return (
        with_running_aggregates(
            legs, ["account"], REQUEST_ORDER, running_sums, 2 * move_count
        )
        .where(is_unresolved & is_debit)
        .withColumns({"funds": funds, "is_funded": is_funded})
        .select(*moves.columns)
    )


def _with_balance_after(resolved: DataFrame, request_count: int) -> DataFrame:
    amount = F.col("amount")
    is_settled = F.col("is_settled")
    is_requester = F.col("side") == 0
    credited_account = F.when(is_settled & F.col("payer").isNotNull(), F.col("payee"))
    legs = resolved.select(
        "*",
        F.posexplode(F.array("account_id", credited_account)).alias("side", "account"),
    )
    delta = amount_if(
        is_settled,
        F.when(F.col("account") == F.col("payer"), -amount).otherwise(amount),
    )
    legs = legs.where(is_requester | F.col("account").isNotNull())
    return (
        with_running_aggregates(
            legs,
            ["account"],
            REQUEST_ORDER,
            {"moved": running_sum(delta)},
            2 * request_count,
        )
        .where(is_requester)
        .select(
            *resolved.columns,
            (F.col("balance") + F.col("moved"))
            .cast(MONEY_TOTAL)
            .alias("balance_after"),
        )
    )
