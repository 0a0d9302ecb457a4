"""Format conversations as ChatML from each participant's perspective, using only built-in Spark functions.

A conversation with n speakers produces n training examples. In each, one speaker is the assistant and only their
turns contribute to the loss. The other speakers are rendered as named users.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import configure_session, quoted
from tillhouse.operators.windows import with_row_number
from tillhouse.workspace import materialize_with_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"


def rotate_perspectives(
    turns_df: DataFrame, *, speaker: str = "role", max_turns: int = 512
) -> DataFrame:
    """Build one training example per `conv_id`, `part` and `participant`.

    The input needs `conv_id`, `turn`, `text` and the column named by `speaker`. In the output, `text` is the rendered
    conversation of `n_turns` turns. `loss_spans` is its loss mask: the [`start`, `stop`) code point ranges of the
    participant's own messages and their end tokens, totalling `n_loss_chars`. Conversations longer than `max_turns`
    are split into parts, so each fits in a task without dropping any turns.

    The `system` speaker appears in every perspective but is never a participant. A part with only system turns
    produces one row with a null participant and no loss spans. Null speakers become `unknown`, null texts become
    empty strings, and rows with a null `conv_id` form one conversation. Text length is unlimited. Null turn numbers
    sort last, with ties broken by speaker and then by text hash. Duplicate rows are removed, other columns are
    ignored, and empty input produces empty output. Special tokens in texts and names are escaped to prevent turn
    injection.
    """
    configure_session(turns_df.sparkSession)
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        F.coalesce(quoted(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns({"unnumbered": F.isnull("turn"), "digest": F.md5("text")})

    # Number the turns using only their keys, not their text. Only turns after the first part need to be joined back.
    sort_cols = ["unnumbered", "turn", "speaker", "digest"]
    join_key = F.struct("conv_id", *sort_cols).alias("key")
    keys_df, turn_count = materialize_with_count(
        normalized_df.select("conv_id", *sort_cols).distinct()
    )
    numbered_df = with_row_number(keys_df, sort_cols, "place", turn_count, ["conv_id"])
    overflow_df = numbered_df.select(
        join_key, F.expr(f"(place - 1) div {max_turns:d}").alias("part")
    ).where("part > 0")

    sorted_turns = F.sort_array(
        F.collect_set(
            F.struct(*sort_cols, _escape_special_tokens(F.col("text")).alias("text"))
        )
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM_ROLE)
    loss_spans = F.aggregate(
        "rendered",
        F.struct(
            F.lit(0).alias("length"),
            F.array().cast("array<struct<start: int, stop: int>>").alias("spans"),
        ),
        _accumulate_loss_spans,
        lambda state: state["spans"],
    )
    return (
        normalized_df.select("*", join_key)
        .join(overflow_df, "key", "left")
        .groupBy("conv_id", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(sorted_turns.alias("turns"))
        .withColumn("participant", F.explode_outer(participants))
        .withColumn("rendered", F.transform("turns", _render_turn))
        .select(
            "conv_id",
            "part",
            "participant",
            F.size("turns").alias("n_turns"),
            F.concat_ws("", F.transform("rendered", _turn_text)).alias("text"),
            loss_spans.alias("loss_spans"),
        )
        .withColumn(
            "n_loss_chars",
            F.aggregate(
                "loss_spans", F.lit(0), lambda acc, x: acc + x["stop"] - x["start"]
            ),
        )
    )


def _escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _render_turn(turn: Column) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(F.col("participant"))
    user_role = F.concat(
        F.lit("user name="),
        F.regexp_replace(_escape_special_tokens(turn["speaker"]), r"\s", "_"),
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise(user_role)
    )
    return F.struct(
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("header"),
        F.concat(turn["text"], F.lit(TURN_END)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _turn_text(turn: Column) -> Column:
    return F.concat(turn["header"], turn["body"], F.lit("\n"))


def _accumulate_loss_spans(state: Column, turn: Column) -> Column:
    start = state["length"] + F.length(turn["header"])
    stop = start + F.length(turn["body"])
    extended_spans = F.array_append(
        state["spans"], F.struct(start.alias("start"), stop.alias("stop"))
    )
    spans = F.when(turn["is_own"], extended_spans).otherwise(state["spans"])
    return F.struct((stop + 1).alias("length"), spans.alias("spans"))
