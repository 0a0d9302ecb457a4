"""Sequential reference implementation of transfer settlement."""

from tests.support import tables


def simulate_transfers_sequentially(data_dir):
    """Apply transfers in request order and return the expected outcomes and final account balances."""
    accounts = {
        row["account_id"]: row for row in tables.read_rows(data_dir, "accounts")
    }
    requests = {
        (row["requested_at"], row["request_id"]): row
        for row in tables.read_rows(data_dir, "service_requests")
    }
    outcomes = []
    for _, request in sorted(requests.items()):
        if request["request_type"] != "Transfer":
            continue
        account_ids = (request["account_id"], request["related_account_id"])
        amount = request["amount"]
        sender, receiver = map(accounts.get, account_ids)
        if amount is None or amount <= 0:
            outcome = "invalid_amount"
        elif account_ids[0] is not None and account_ids[0] == account_ids[1]:
            outcome = "same_account"
        elif not (sender and receiver):
            outcome = "unknown_account"
        elif sender["balance"] < amount:
            outcome = "insufficient_funds"
        elif sender["status"] != "Active":
            outcome = "not_active"
        else:
            outcome = "settled"
            sender["balance"] -= amount
            receiver["balance"] += amount
        outcomes.append(
            (
                request["request_id"],
                *account_ids,
                amount,
                outcome,
                sender and sender["balance"],
            )
        )
    return sorted(outcomes), sorted(
        (account_id, account["balance"]) for account_id, account in accounts.items()
    )
