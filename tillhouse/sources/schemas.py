"""Declared schemas of the source tables. The first column of each table is its ID."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 2)
PERCENTAGE = DecimalType(5, 2)


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns required by its declared schema."""


def require_columns(
    source: str, actual_columns: Sequence[str], required_columns: Sequence[str]
) -> None:
    if missing := [name for name in required_columns if name not in actual_columns]:
        raise MissingColumnsError(
            f"{source} lacks the required columns {', '.join(missing)}"
        )


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BRANCHES = build_schema(
    branch_id=ID, branch_name=TEXT, address=TEXT, city=TEXT, state=TEXT, zip_code=TEXT
)

EMPLOYEES = build_schema(
    employee_id=ID,
    first_name=TEXT,
    last_name=TEXT,
    job_role=TEXT,
    branch_id=ID,
    hire_date=DATE,
    user_name=TEXT,
    access_role=TEXT,
)

CUSTOMERS = build_schema(
    customer_id=ID,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone=TEXT,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    zip_code=TEXT,
    date_of_birth=DATE,
    join_date=DATE,
)

CUSTOMER_CHANGES = build_schema(
    change_id=ID,
    customer_id=ID,
    changed_at=TIMESTAMP,
    first_name=TEXT,
    last_name=TEXT,
    city=TEXT,
    state=TEXT,
)

ACCOUNTS = build_schema(
    account_id=ID,
    customer_id=ID,
    branch_id=ID,
    account_type=TEXT,
    balance=AMOUNT,
    open_date=DATE,
    status=TEXT,
)

ACCOUNT_CUSTOMERS = build_schema(account_id=ID, customer_id=ID, holder_role=TEXT)

LOANS = build_schema(
    loan_id=ID,
    customer_id=ID,
    branch_id=ID,
    loan_type=TEXT,
    principal_amount=AMOUNT,
    interest_rate=PERCENTAGE,
    term_months=IntegerType(),
    start_date=DATE,
    status=TEXT,
)

BANK_TRANSACTIONS = build_schema(
    transaction_id=TEXT,
    account_id=ID,
    transaction_type=TEXT,
    amount=AMOUNT,
    transaction_date=TIMESTAMP,
    description=TEXT,
    related_account_id=ID,
    channel=TEXT,
)

TRANSACTION_FEED = build_schema(
    landing_id=ID,
    source_file=TEXT,
    received_at=TIMESTAMP,
    transaction_id=TEXT,
    account_id=ID,
    transaction_type=TEXT,
    amount=TEXT,
    transaction_date=TEXT,
    description=TEXT,
    related_account_id=ID,
    channel=TEXT,
)

# The feed schema after amounts and dates have been parsed.
CLEAN_FEED = build_schema(
    **{field.name: field.dataType for field in TRANSACTION_FEED}
    | {"amount": AMOUNT, "transaction_date": TIMESTAMP}
)

SERVICE_REQUESTS = build_schema(
    request_id=ID,
    request_type=TEXT,
    requested_at=TIMESTAMP,
    account_id=ID,
    related_account_id=ID,
    customer_id=ID,
    branch_id=ID,
    account_type=TEXT,
    amount=AMOUNT,
    description=TEXT,
)

ETL_STEP_LOG = build_schema(
    log_id=ID,
    run_id=TEXT,
    job_name=TEXT,
    step_name=TEXT,
    status=TEXT,
    logged_at=TIMESTAMP,
    rows_processed=LongType(),
    error_message=TEXT,
    dq_score=PERCENTAGE,
)

FRAUD_CASES = build_schema(
    case_id=ID, transaction_id=TEXT, confirmed_at=TIMESTAMP, reported_by=TEXT
)

SOURCE_SCHEMAS = {
    "branches": BRANCHES,
    "employees": EMPLOYEES,
    "customers": CUSTOMERS,
    "customer_changes": CUSTOMER_CHANGES,
    "accounts": ACCOUNTS,
    "accounts_prior": ACCOUNTS,
    "account_customers": ACCOUNT_CUSTOMERS,
    "loans": LOANS,
    "bank_transactions": BANK_TRANSACTIONS,
    "transaction_feed": TRANSACTION_FEED,
    "service_requests": SERVICE_REQUESTS,
    "etl_step_log": ETL_STEP_LOG,
    "fraud_cases": FRAUD_CASES,
}
