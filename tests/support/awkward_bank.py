"""A small bank dataset of edge cases: hot keys, ties, orphan records, boundary values and malformed strings.

All data is synthetic, including the deliberately corrupted amounts and dates.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import tables
from tillhouse.domain import ACCOUNT_TYPES, CHANNELS, LOAN_STATUSES, TRANSACTION_TYPES

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "NaN",
    "N/A",
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "a\r\nb",
    "𝔘ni ☃ ",
    "#1",
]
AMOUNTS = [
    "0",
    "-5.00",
    "0.05",
    "8999.99",
    "9000",
    "9999",
    "9999.50",
    "10000",
    "50000",
    "50000.01",
    "73000.03",
]
AMOUNT_TEXTS = [
    None,
    "",
    "N/A",
    "NaN",
    "$12.50",
    "1,250.00",
    " 7 ",
    "1e3",
    "5.",
    ".5",
    "+5",
    "1.234",
    "5\n",
    "\t5",
]
AMOUNT_TEXTS += ["-0", "٣", "1000000000.01", "9" * 17]
DATE_TEXTS = [
    None,
    "",
    "2026-02-30 10:00:00",
    "2026-01-05",
    "05/01/2026 10:00",
    "2026-01-05 24:00:00",
]
DATE_TEXTS += [
    " 2026-01-05 10:00:00",
    "2026-01-05 10:00:00\n",
    "2026-1-5 10:00:00",
    "2026-01-05T10:00:00",
]
DATE_TEXTS += ["0000-01-01 00:00:00", "2026-01-05 10:00:60"]
EDGE_TIMESTAMPS = [
    "2022-06-15 00:00:00",
    "2025-07-01 00:00:00",
    "2025-09-30 23:59:59.999999",
    "2025-10-01 00:00:00",
]
EDGE_TIMESTAMPS += [
    "2025-12-01 00:00:00",
    "2025-12-27 22:00:00",
    "2025-12-28 06:00:00",
    "2025-12-31 23:59:59",
]
BIRTH_DATES = [
    None,
    "1850-01-01",
    "1899-12-31",
    "1900-01-01",
    "2000-12-31",
    "2002-01-06",
    "2002-01-07",
    "2030-01-01",
]

# A low rows-per-task setting makes this small dataset partition like a large one.
SMALL_TASK_ROWS = 25

HOT_ACCOUNT = 1_000_000_000
ACCOUNT_IDS = [HOT_ACCOUNT + offset for offset in range(0, 180, 2)] + [9_999_999_999]


def make_edge_case_tables(seed):
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_replace(value, *alternatives, probability=0.15):
        return choice(alternatives) if rng.random() < probability else value

    def random_date(first_year, last_year):
        return date(first_year, 1, 1) + timedelta(
            days=rng.randrange(365 * (last_year - first_year + 1))
        )

    def random_timestamp():
        timestamp = datetime(2021, 1, 1) + timedelta(
            seconds=rng.randrange(1826 * 86_400)
        )
        # Skip March and April to leave gaps in the monthly series.
        timestamp += timedelta(days=61 if timestamp.month in (3, 4) else 0)
        return maybe_replace(timestamp, *map(datetime.fromisoformat, EDGE_TIMESTAMPS))

    def random_amount():
        return maybe_replace(
            Decimal(rng.randrange(1, 40_000)) / 100,
            *map(Decimal, AMOUNTS),
            probability=0.2,
        )

    def random_account_id():
        return maybe_replace(
            choice([*ACCOUNT_IDS, 404, 405]), HOT_ACCOUNT, probability=1 / 3
        )

    def make_account(account_id):
        return tables.account(
            account_id,
            customer_id=maybe_replace(rng.randrange(1, 66), 1, probability=0.2),
            branch_id=choice([1, 1, 2, 3, 4, 5, 6, 7, 99]),
            account_type=maybe_replace(choice(ACCOUNT_TYPES), "checking", "Loan"),
            balance=random_amount(),
            open_date=maybe_replace(
                random_date(2019, 2025),
                None,
                date(2025, 11, 30),
                date(2025, 12, 31),
                date(2026, 2, 1),
            ),
            status=maybe_replace("Active", "Closed", "Suspended", "active"),
        )

    def make_transaction(index):
        return tables.transaction(
            choice(["t", "T", "é", "𝔘", "～"]) + str(index),
            random_amount(),
            random_timestamp(),
            account_id=random_account_id(),
            transaction_type=maybe_replace(
                choice(TRANSACTION_TYPES), "deposit", "Fee", "Transfer "
            ),
            description=choice(TEXTS),
            related_account_id=maybe_replace(
                random_account_id(), None, probability=0.4
            ),
            channel=maybe_replace(choice(CHANNELS), None, "branch", " ATM"),
        )

    def make_feed_row(index):
        event_time = datetime(2025, 12, 31, 22) + timedelta(
            days=choice([0, 0, 0, 31, 90]), minutes=rng.randrange(0, 240, 5)
        )
        return tables.make_feed_row(
            index * 3,
            maybe_replace(
                f"t{rng.randrange(1300, 1900)}", None, "", "resent", "RESENT"
            ),
            maybe_replace(str(random_amount()), *AMOUNT_TEXTS),
            maybe_replace(str(event_time), *DATE_TEXTS),
            source_file=maybe_replace(
                "big.csv", *(f"day{n}.csv" for n in range(60)), probability=0.4
            ),
            received_at=event_time
            + timedelta(seconds=maybe_replace(60, -30, 86_400, 86_401, 3_000_000)),
            account_id=maybe_replace(random_account_id(), None, probability=0.05),
            transaction_type=maybe_replace(choice(TRANSACTION_TYPES), None, ""),
            description=choice(TEXTS),
        )

    def make_service_request(request_id):
        return tables.make_request(
            request_id,
            choice(
                [
                    *TRANSACTION_TYPES,
                    "Transfer",
                    "Transfer",
                    "OpenAccount",
                    maybe_replace("deposit", "DataAccess"),
                ]
            ),
            datetime(2026, 1, 1) + timedelta(hours=rng.randrange(100)),
            account_id=maybe_replace(random_account_id(), None, probability=0.05),
            related_account_id=maybe_replace(
                random_account_id(), None, probability=0.05
            ),
            customer_id=maybe_replace(rng.randrange(1, 66), None, 1),
            branch_id=maybe_replace(rng.randrange(1, 9), None, 99),
            account_type=maybe_replace(choice(ACCOUNT_TYPES), None, "savings"),
            amount=maybe_replace(random_amount(), None, probability=0.05),
        )

    def make_log_entry(log_id):
        return {
            "log_id": log_id,
            "run_id": maybe_replace(
                "hot-run", *(f"run{n}" for n in range(15)), probability=0.6
            ),
            "job_name": maybe_replace("refresh", "lake"),
            "step_name": maybe_replace("load", "check"),
            "status": choice(
                ["RUNNING", "RUNNING", "RUNNING", "SUCCESS", "FAILED", "running"]
            ),
            "logged_at": datetime(2025, 6, 15)
            + timedelta(choice([-400, 0, 0]), milliseconds=choice(range(-9, 30)) * 700),
            "rows_processed": maybe_replace(log_id, None),
            "error_message": choice(TEXTS),
            "dq_score": choice([None, "99.5"]),
        }

    accounts = [make_account(account_id) for account_id in ACCOUNT_IDS]
    accounts[0] = tables.account(HOT_ACCOUNT, balance=2000)
    customer_changes = [
        tables.make_customer_change(
            change_id,
            maybe_replace(rng.randrange(1, 64), 1, probability=1 / 3),
            maybe_replace(
                random_timestamp(),
                datetime(1900, 1, 1),
                datetime(1899, 5, 5),
                datetime(2026, 3, 1),
                probability=0.05,
            ),
            city=choice(["Alder", "Alder", "alder", None]),
            state=choice(["North", "North", "South", None]),
        )
        for change_id in range(150)
    ]
    requests = [make_service_request(request_id) for request_id in range(400)]
    rows_by_table = {
        "branches": [
            tables.branch(
                n,
                branch_name=choice(["Main", "Docks", "Étoile"]),
                state=["North", "South", "north "][n // 4],
            )
            for n in range(1, 11)
        ],
        "employees": [
            tables.make_employee(
                n,
                branch_id=choice([1, 2, 3, 9, 99]),
                hire_date=maybe_replace(random_date(2010, 2025), None),
                user_name=maybe_replace(f"user{n}", None, "", "shared"),
                access_role=choice(
                    [
                        None,
                        "teller",
                        "analyst",
                        "engineer",
                        "executive",
                        "owner",
                        "Owner",
                    ]
                ),
            )
            for n in range(30)
        ],
        "customers": [
            tables.customer(
                n,
                email=maybe_replace(
                    f"c{n}@example.com",
                    "same@example.com",
                    "@example.com",
                    "a@b.",
                    *TEXTS,
                    probability=0.3,
                ),
                phone=maybe_replace(
                    "555-0100", "1234", "12345", *TEXTS, probability=0.3
                ),
                address=maybe_replace("2 Low Rd", *TEXTS, probability=0.5),
                state=choice(["North", "NORTH", "South "]),
                date_of_birth=maybe_replace(
                    random_date(1950, 2005), *BIRTH_DATES, probability=0.3
                ),
            )
            for n in range(1, 61)
        ],
        "customer_changes": customer_changes + customer_changes[::7],
        "accounts": accounts,
        "accounts_prior": [
            *(
                maybe_replace(row, make_account(row["account_id"]), probability=0.4)
                for row in accounts[:70]
            ),
            make_account(404),
        ],
        "account_customers": [
            {
                "account_id": account_id,
                "customer_id": customer_id,
                "holder_role": choice(["Primary", "Joint", "primary"]),
            }
            for account_id in [*ACCOUNT_IDS, 404]
            for customer_id in rng.sample(range(1, 66), choice([0, 1, 1, 2, 3, 7]))
        ],
        "loans": [
            tables.loan(
                n,
                customer_id=rng.randrange(1, 66),
                branch_id=choice([1, 2, 3, 99]),
                loan_type=(
                    "Boat"
                    if n == 0
                    else choice(["Auto", "Mortgage", "auto", "Ünsecured"])
                ),
                principal_amount=random_amount(),
                interest_rate=maybe_replace(
                    Decimal(rng.randrange(16, 32)) / 4, 0, -1, "99.99", 104
                ),
                term_months=choice([-3, 0, 1, 7, 12, 360]),
                start_date=maybe_replace(
                    random_date(2018, 2025),
                    None,
                    date(2025, 11, 30),
                    date(2024, 12, 31),
                    date(2026, 3, 1),
                ),
                status=maybe_replace(choice(LOAN_STATUSES), "active", "Restructured"),
            )
            for n in range(120)
        ],
        "bank_transactions": [make_transaction(index) for index in range(1500)],
        "transaction_feed": [make_feed_row(index) for index in range(600)],
        "service_requests": requests + requests[::9],
        "etl_step_log": [make_log_entry(log_id) for log_id in range(300)],
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table
