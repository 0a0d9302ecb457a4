"""Measure per-task shuffle reads on synthetic bank data where each hot key covers a third of a large table."""

from collections import Counter

from tests.support.event_log import stop_and_read_task_metrics, create_event_log_session
from tillhouse.catalog import all_jobs
from tillhouse.operators.slices import TASK_ROWS_SETTING
from tillhouse.session import map_concurrently
from tillhouse.sources.schemas import SOURCE_SCHEMAS

ROW_COUNT = 30_000

# Scale Spark's thresholds down to this dataset: broadcast joins are off, and a few thousand rows make a large task.
SMALL_CLUSTER_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.shuffle.compress": "false",
    TASK_ROWS_SETTING: "500",
}


def skewed_key_expr(salt, default_expr, hot_key_expr="0"):
    return f"if(pmod(hash(id, {salt}), 3) = 0, {hot_key_expr}, {default_expr})"


def foreign_key_expr(salt, parent_count=ROW_COUNT):
    return skewed_key_expr(salt, f"pmod(hash({salt}, id), {parent_count})")


def random_choice_expr(salt, *values):
    return f"elt(pmod(hash({salt}, id), {len(values)}) + 1, {', '.join(map(repr, values))})"


def write_skewed_bank(spark, folder):
    timestamp_expr = f"timestamp_seconds(1767000000 - {skewed_key_expr(1, 'pmod(hash(id), 150000000)')})"
    transaction_types = ("Deposit", "Withdrawal", "Transfer", "Transfer")
    shared_exprs = {
        "account_id": foreign_key_expr(2),
        "related_account_id": foreign_key_expr(3),
        "customer_id": foreign_key_expr(4),
        "branch_id": foreign_key_expr(5, 50),
        "amount": skewed_key_expr(6, "pmod(hash(id), 12000)", "9500"),
        "balance": "20000",
        "transaction_type": random_choice_expr(7, *transaction_types),
        "request_type": random_choice_expr(
            8, *transaction_types, "OpenAccount", "DataAccess"
        ),
        "account_type": "'Checking'",
        "channel": "'Branch'",
        "status": f"if(id = 0, 'Active', {random_choice_expr(9, 'Active', 'Active', 'RUNNING', 'Defaulted')})",
        **dict.fromkeys(
            ["email", "run_id", "source_file", "transaction_id", "city"],
            foreign_key_expr(10),
        ),
        **dict.fromkeys(
            [
                "transaction_date",
                "received_at",
                "requested_at",
                "changed_at",
                "logged_at",
            ],
            timestamp_expr,
        ),
        **dict.fromkeys(
            ["open_date", "start_date", "date_of_birth", "join_date", "hire_date"],
            timestamp_expr,
        ),
    }
    for table_name, schema in SOURCE_SCHEMAS.items():
        unique_key = (
            "customer_id" if table_name == "account_customers" else schema.names[0]
        )
        column_exprs = shared_exprs | {unique_key: "id"}
        df = spark.range(
            50 if table_name in ("branches", "employees") else ROW_COUNT,
            numPartitions=8,
        ).selectExpr(
            *(
                f"cast({column_exprs.get(c.name, '1')} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in schema
            )
        )
        df.write.parquet(f"{folder}/{table_name}.parquet")


def largest_tasks(folder, job_names):
    """Return each job's maximum shuffle records read by one task. Starts a session, so run it in a new process."""
    spark = create_event_log_session(folder, SMALL_CLUSTER_CONFIG)
    write_skewed_bank(spark, folder)
    jobs = all_jobs()

    def run_job(job_name):
        spark.sparkContext.setLocalProperty("job_name", job_name)
        jobs[job_name](spark, folder).write.format("noop").mode("append").save()

    map_concurrently(spark, run_job, job_names)
    max_records_read = Counter()
    for properties, metrics in stop_and_read_task_metrics(spark, folder):
        job_name = properties.get("job_name")
        max_records_read[job_name] = max(
            max_records_read[job_name],
            metrics["Shuffle Read Metrics"]["Total Records Read"],
        )
    return max_records_read
