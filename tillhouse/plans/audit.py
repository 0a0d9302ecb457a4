"""Build audit records, one row per attempt, from the start and end events of load steps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import year_month
from tillhouse.functions.money import percent
from tillhouse.operators.windows import running_min, with_running_aggregates
from tillhouse.sources.store import TableStore

AUDIT_TABLE = "step_audit"
STEP_KEY_COLUMNS = ["run_id", "job_name", "step_name"]
END_DETAIL_COLUMNS = ["rows_processed", "error_message", "dq_score"]


def attempts(events_df: DataFrame) -> DataFrame:
    """Pair each RUNNING event with the next non-RUNNING event of the same step.

    The end event is computed as a running minimum in reverse time order, which scales to any number of events per step.
    """
    is_start = F.col("status") == "RUNNING"
    end_event = F.when(
        ~is_start, F.struct("logged_at", "log_id", "status", *END_DETAIL_COLUMNS)
    )
    reverse_order = {
        "time_reversed": -F.unix_micros("logged_at"),
        "id_reversed": F.bitwise_not("log_id"),
    }
    paired_df = with_running_aggregates(
        events_df.withColumns(reverse_order),
        STEP_KEY_COLUMNS,
        list(reverse_order),
        {"end": running_min(end_event)},
    )
    return paired_df.where(is_start).select(
        "log_id",
        *STEP_KEY_COLUMNS,
        F.col("logged_at").alias("started_at"),
        F.col("end.logged_at").alias("ended_at"),
        (F.unix_seconds("end.logged_at") - F.unix_seconds("logged_at")).alias(
            "duration_seconds"
        ),
        F.coalesce("end.status", "status").alias("status"),
        *(F.col(f"end.{name}").alias(name) for name in END_DETAIL_COLUMNS),
    )


def update_audit_table(store: TableStore, events_df: DataFrame) -> None:
    """Upsert attempts into the audit table, inserting new ones and closing open ones that have ended.

    `events_df` must be the full log, or every event since some point in time. Only changed months are rewritten.
    """
    if store.has(AUDIT_TABLE):
        open_df = (
            store.read(AUDIT_TABLE)
            .where(F.col("ended_at").isNull())
            .join(events_df, "log_id", "left_anti")
        )
        start_events_df = open_df.select(
            "log_id",
            *STEP_KEY_COLUMNS,
            "status",
            F.col("started_at").alias("logged_at"),
        )
        events_df = events_df.unionByName(start_events_df, allowMissingColumns=True)
    attempts_df = attempts(events_df).withColumn("started_in", year_month("started_at"))
    store.commit(store.upserting(AUDIT_TABLE, attempts_df, ["log_id"], "started_in"))


def read_audit_table(store: TableStore) -> DataFrame:
    return store.read(AUDIT_TABLE).drop("started_in")


def summarize_run_health(attempts_df: DataFrame, max_failures: int = 20) -> DataFrame:
    """Return two lists, newest first: the single `latest` attempt and the most recent `failed` attempts."""
    latest_first = [F.desc("started_at"), F.desc("log_id")]

    def rank_latest(list_name: str, df: DataFrame, limit: int) -> DataFrame:
        position = F.row_number().over(Window.orderBy(*latest_first))
        return (
            df.orderBy(*latest_first)
            .limit(limit)
            .withColumns({"list_name": F.lit(list_name), "list_position": position})
            .select(
                "list_name",
                "list_position",
                "log_id",
                *STEP_KEY_COLUMNS,
                "started_at",
                "status",
                "error_message",
            )
        )

    failed_df = attempts_df.where(F.col("status") == "FAILED")
    return rank_latest("latest", attempts_df, 1).unionByName(
        rank_latest("failed", failed_df, max_failures)
    )


def summarize_step_reliability(attempts_df: DataFrame) -> DataFrame:
    """Summarize retries, failures, unfinished attempts, durations and last success time per job and step."""
    failure_count = F.count_if(F.col("status") == "FAILED")
    return attempts_df.groupBy("job_name", "step_name").agg(
        F.count("*").alias("attempts"),
        (F.count("*") - F.count_distinct("run_id")).alias("retries"),
        failure_count.alias("failures"),
        F.count_if(F.col("ended_at").isNull()).alias("unfinished"),
        percent(failure_count, F.count("*")).alias("failure_pct"),
        F.avg("duration_seconds").alias("avg_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
        F.max(F.when(F.col("status") == "SUCCESS", F.col("ended_at"))).alias(
            "last_success_at"
        ),
    )
