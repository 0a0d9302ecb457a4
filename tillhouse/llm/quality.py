"""Quality rules with adaptive thresholds per language and source, using only built-in Spark functions.

Typical word length and uppercase ratio vary by language and site, so each signal gets a quantile sketch per peer
group (language and source). A document fails a rule when it is an outlier relative to its group's quartiles.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import unpivot_columns, alias_columns
from tillhouse.llm import sketches
from tillhouse.llm.corpus import (
    WORD_PATTERN,
    let,
    configure_session,
    split_on_whitespace,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Fixed thresholds for the two base rules. Texts that are too short or too repetitive fail without a peer comparison.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


class Rule(NamedTuple):
    """A quality signal, defined as a SQL expression over the output of `compute_text_stats`. `least_spread` is the
    minimum interquartile range (IQR), for groups where nearly all documents share a value, such as zero symbols.
    """

    signal: str
    least_spread: float
    has_floor: bool = False


RULES = {
    "word_length": Rule("word_chars / n_words", 0.5, has_floor=True),
    "symbols": Rule("n_symbols / n_words", 0.03),
    "capitals": Rule("n_capitals / word_chars", 0.04),
    "non_letters": Rule("n_non_letters / word_chars", 0.05),
    "duplicate_lines": Rule("n_dup_lines / n_lines", 0.1),
}


def evaluate_quality(
    docs: DataFrame, *, iqr_multiplier: float = 3.0, min_peers: int = 30
) -> DataFrame:
    """Evaluate every document against quality thresholds derived from the same corpus.

    Returns the columns of `compute_text_stats` plus `failed_rules` and `kept`. Every row is evaluated, including
    duplicates and rows with a null id; extra columns are ignored. Null or empty text has no words and fails the base
    rules, and there is no maximum text length. A null language or source forms its own group, a value equal to its
    threshold passes, and empty input returns an empty DataFrame.
    """
    configure_session(docs.sparkSession)
    stats = materialize(compute_text_stats(docs))
    return apply_thresholds(
        stats,
        compute_peer_quartiles(materialize(sketch_signals(stats)), min_peers),
        iqr_multiplier,
    )


def filter_by_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` passes `evaluate_quality`."""
    return docs.join(
        evaluate_quality(docs, **options).where("kept").select("doc_id"),
        "doc_id",
        "left_semi",
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, the counts used by the quality rules, and `base_failed`."""
    text, words, lines, filtered_chars = map(
        F.col, ("text", "words", "lines", "unusual")
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.length(_keep_matching_chars(filtered_chars, SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_lines": F.size(lines),
        "n_capitals": F.length(_keep_matching_chars(filtered_chars, r"\p{Lu}")),
        "n_non_letters": F.length(
            _keep_matching_chars(filtered_chars, r"[^\p{L}\p{M}]")
        ),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        docs.select(
            "doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")
        )
        .withColumn("words", split_on_whitespace(text))
        # Most characters are lowercase ASCII or whitespace. Strip them once so the character counts don't rescan them.
        .withColumn("unusual", _keep_matching_chars(text, r"[^a-z \t\n\x0B\f\r]"))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .select(
            "doc_id",
            "lang",
            "source",
            *alias_columns(
                {name: count.cast("long") for name, count in counts.items()}
            ),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )


def sketch_signals(stats: DataFrame) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `signal` from the documents that pass the base rules.

    To evaluate a new batch against all previous ones, store the sketches and pass their union to
    `compute_peer_quartiles`.
    """
    signals = {name: F.expr(rule.signal) for name, rule in RULES.items()} | {
        "n_words": F.col("n_words")
    }
    values = stats.where("NOT base_failed").select(
        "lang", "source", unpivot_columns(signals).alias("signal", "value")
    )
    return sketches.build_sketches(values, ["lang", "source", "signal"], "value")


def compute_peer_quartiles(signal_sketches: DataFrame, min_peers: int) -> DataFrame:
    """Return a `quartiles` map, keyed by signal, for each `peers` group (language and source).

    A group with fewer than `min_peers` documents falls back to the merged sketch of its language, or to the
    corpus-wide sketch if the language is also too small.
    """
    peers = F.struct("lang", "source").alias("peers")
    scopes = F.array(
        F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]")
    )
    merged = sketches.merge(
        signal_sketches.withColumn("scope", F.explode(scopes)), ["scope", "signal"]
    )
    by_signal = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "median", "high")))
    )
    by_scope = (
        sketches.estimate_quantiles(
            merged, ["scope", "signal"], {"low": 0.25, "median": 0.5, "high": 0.75}
        )
        .where((F.col("weight") >= min_peers) | (F.col("scope") == "[]"))
        .groupBy("scope")
        .agg(by_signal.alias("quartiles"))
    )
    groups = signal_sketches.select("lang", "source").distinct()
    candidates = lookup_join(
        groups.select(peers, F.posexplode(scopes).alias("width", "scope")),
        by_scope,
        ["scope"],
        "inner",
    )
    return candidates.groupBy("peers").agg(
        F.min_by("quartiles", "width").alias("quartiles")
    )


def apply_thresholds(
    stats: DataFrame, peer_quartiles: DataFrame, iqr_multiplier: float
) -> DataFrame:
    """Add `failed_rules` and `kept`, using thresholds `iqr_multiplier` interquartile ranges beyond the quartiles.

    Averages over fewer words have higher variance, so for a text shorter than its group's median the IQR is scaled by
    sqrt(median word count / word count). A document whose group has no quartiles passes all adaptive rules.
    """
    quartiles = F.col("quartiles")
    length_factor = F.sqrt(
        F.greatest(quartiles["n_words"]["median"] / F.col("n_words"), F.lit(1.0))
    )

    def violates_rule(name: str, rule: Rule) -> Column:
        value = F.expr(rule.signal)
        q1 = quartiles[name]["low"]
        q3 = quartiles[name]["high"]
        margin = iqr_multiplier * F.greatest(
            (q3 - q1) * length_factor, F.lit(rule.least_spread)
        )
        return (value > q3 + margin) | (F.lit(rule.has_floor) & (value < q1 - margin))

    failed_rules = F.array_compact(
        F.array(
            *(F.when(violates_rule(name, rule), name) for name, rule in RULES.items())
        )
    )
    return (
        lookup_join(
            stats.withColumn("peers", F.struct("lang", "source")),
            peer_quartiles,
            ["peers"],
        )
        .withColumn(
            "failed_rules",
            F.when(F.col("base_failed"), F.lit(["base"])).otherwise(failed_rules),
        )
        .select(
            *stats.columns, (F.size("failed_rules") == 0).alias("kept"), "failed_rules"
        )
    )


def _keep_matching_chars(text: Column, character_class: str) -> Column:
    return F.concat_ws("", F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a duplicate n-gram of `REPEAT_WINDOW` words.

    Each n-gram's hash and position are packed into one integer for sorting. Only n-grams that share a hash are then
    compared as text.
    """

    def build_ngram_keys(word_hashes: Column) -> Column:
        def pack_key(start: Column) -> Column:
            ngram_hash = F.hash(
                *(F.get(word_hashes, start + offset) for offset in range(REPEAT_WINDOW))
            )
            return F.shiftleft(ngram_hash.cast("long"), 32) + start

        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(word_hashes) - REPEAT_WINDOW, F.lit(0))
            ),
            pack_key,
        )

    def key_to_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    keys = let(F.transform(words, lambda word: F.hash(word)), build_ngram_keys)
    candidates = _filter_duplicate_prefixes(keys, lambda key: F.shiftright(key, 32))
    duplicates = _filter_duplicate_prefixes(
        F.transform(candidates, key_to_ngram), lambda ngram: ngram["text"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the values whose prefix occurs more than once. The prefix must be the values' leading sort key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(F.get(sorted_values, i + offset)) for offset in (-1, 1)
            )
            return (get_prefix(value) == prev_prefix) | (
                get_prefix(value) == next_prefix
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)
