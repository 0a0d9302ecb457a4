"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit is predicted by a binary classifier over hashed byte n-grams.
Loss-weighted decoding (Escalera, Pujol and Radeva, 2008) selects the language whose codeword is closest to the
classifier outputs: each bit's loss is weighted by that bit's accuracy for the language.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import hash_fraction
from tillhouse.llm.arrays import chunks, flatten_bytes, to_list_array, sliding_ints
from tillhouse.llm.corpus import (
    OVERSAMPLING_FACTOR,
    configure_session,
    with_struct_fields,
)
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Use an exhaustive code (one bit per binary split) for up to this many languages, and a random code for more.
MAX_EXHAUSTIVE_CODE_LANGUAGES = 7

FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS

# Odd multipliers for hashing n-grams of one to four bytes.
_NGRAM_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Each task fits the classifiers on this many documents; the weights are then averaged across tasks.
DOCS_PER_FIT = 400
RIDGE_PENALTY = 0.3

# Maximum length of the excerpts used to augment the full training texts and to calibrate the model.
EXCERPT_CHARS = 120


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray
    classifiers: np.ndarray
    bit_weights: np.ndarray
    sharpness: float = 1.0

    @classmethod
    def fit(cls, labelled_df: DataFrame, *, docs_per_language: int = 1000) -> Self:
        """Train on `text` and `lang`, using a hash-based sample of up to `docs_per_language` documents per language.

        Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
        """
        spark = configure_session(labelled_df.sparkSession)
        labelled_df = labelled_df.dropna(subset="lang").select(
            "text", "lang", F.xxhash64("doc_id", "text").alias("draw")
        )
        language_sizes = labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
        if len(language_sizes) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        # Downsample during the scan so that the window partition stays small even for the largest language.
        sample_df = materialize(
            labelled_df.join(
                F.broadcast(
                    create_small_dataframe(
                        spark, language_sizes, "lang string, size long"
                    )
                ),
                "lang",
            )
            .where(
                hash_fraction("draw") * F.col("size")
                <= OVERSAMPLING_FACTOR * docs_per_language
            )
            .where(F.col("text").rlike(r"\p{L}"))
            .withColumn(
                "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
            )
            .where(F.col("place") <= docs_per_language)
        )
        counts = dict(sample_df.groupBy("lang").count().collect())
        codewords = design_codewords(len(counts))
        model = cls(
            sorted(counts),
            codewords,
            np.zeros((FEATURES, codewords.shape[1]), np.float32),
            np.abs(codewords),
        )
        if len(counts) < 2:
            return model
        return model._trained(
            sample_df, math.ceil(sum(counts.values()) / DOCS_PER_FIT)
        )._calibrated(sample_df)

    def identify(self, docs: DataFrame, *, min_margin: float = 0.2) -> DataFrame:
        """Add `lang_pred`, its probability `score`, `runner_up`, and `ambiguous` (top-two margin below `min_margin`).

        Reads only `text`, without truncation, and overwrites existing output columns. Each row is classified
        independently, including duplicates. The prediction is `und` with score 0 if the text is null or has no
        letters, or if the model has no languages. Ties are broken by language name and flagged as ambiguous. Empty
        input returns an empty DataFrame.
        """
        configure_session(docs.sparkSession)

        @F.arrow_udf(
            "lang_pred string, score double, runner_up string, ambiguous boolean"
        )
        def predict_language(texts: pa.Array) -> pa.Array:
            # Pad with two zero-probability classes so that the top two always exist.
            labels = pa.array([*self.languages, None, None], pa.string())
            probabilities = np.pad(
                self.chances(self.bit_outputs(texts)), ((0, 0), (0, 2))
            )
            top_two = np.argsort(-probabilities, axis=1, kind="stable")[:, :2]
            top_two[
                ~np.array(pc.match_substring_regex(texts, r"\p{L}").fill_null(False))
            ] = len(self.languages)
            top_score, runner_up_score = np.take_along_axis(
                probabilities, top_two, axis=1
            ).T
            columns = {
                "lang_pred": labels.take(top_two[:, 0]).fill_null(UNDETERMINED),
                "score": top_score,
                "runner_up": labels.take(top_two[:, 1]),
                "ambiguous": (top_score > 0)
                & (top_score - runner_up_score < min_margin),
            }
            return pa.record_batch(columns).to_struct_array()

        # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and evaluate it twice.
        return with_struct_fields(docs, predict_language.asNondeterministic()("text"))

    def bit_outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the classifier output for each text and bit. Confident predictions are close to 1 or -1."""
        outputs = [
            extract_ngram_features(texts[chunk]) @ self.classifiers
            for chunk in chunks(texts, 1 << 17, 16)
        ]
        return np.concatenate(outputs).astype(float)

    def chances(self, outputs: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted exponential loss of its codeword."""
        outputs = outputs.clip(-1, 1)
        pos_weights = self.bit_weights * (self.codewords > 0)
        neg_weights = self.bit_weights * (self.codewords < 0)
        scores = np.exp(
            -self.sharpness
            * (np.exp(-outputs) @ pos_weights.T + np.exp(outputs) @ neg_weights.T)
        )
        return scores / scores.sum(axis=1, keepdims=True)

    def _numbers(self, langs: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(langs, pa.array(self.languages)).to_numpy()

    def _trained(self, sample_df: DataFrame, group_count: int) -> Self:
        """Fit the classifiers by divide-and-conquer dual ridge regression (Zhang, Duchi and Wainwright, 2013)."""

        def fit_group(group: pa.Table) -> pa.Table:
            group = group.sort_by("draw")
            texts = pa.concat_arrays([*group["text"].chunks, *group["excerpt"].chunks])
            features = np.empty((len(texts), FEATURES), np.float32)
            for chunk in chunks(texts, 1 << 17, 16):
                features[chunk] = extract_ngram_features(texts[chunk])
            targets = np.tile(self.codewords[self._numbers(group["lang"])], (2, 1))
            dual_coefs = np.linalg.solve(
                features @ features.T + RIDGE_PENALTY * np.eye(len(texts)), targets
            )
            weights = (features.T @ dual_coefs.astype(np.float32)).ravel()
            return pa.table(
                {"cell": np.arange(len(weights), dtype=np.int32), "weight": weights}
            )

        weights_df = (
            sample_df.withColumn("excerpt", _sample_excerpt("training"))
            .groupBy(
                F.pmod(F.col("place") + F.hash("lang").cast("long"), F.lit(group_count))
            )
            .applyInArrow(fit_group, "cell int, weight float")
            .groupBy("cell")
            .agg(
                F.avg(F.col("weight").cast("decimal(18,9)"))
                .cast("float")
                .alias("weight")
            )
        )
        return replace(
            self,
            classifiers=weights_df.toArrow()
            .sort_by("cell")["weight"]
            .to_numpy()
            .reshape(FEATURES, -1),
        )

    def _calibrated(self, sample_df: DataFrame) -> Self:
        """Weight bits by their accuracy on newly sampled excerpts, then select `sharpness` by maximum likelihood."""

        @F.arrow_udf("array<double>")
        def compute_bit_outputs(texts: pa.Array) -> pa.Array:
            return to_list_array(
                self.bit_outputs(texts).ravel(),
                np.full(len(texts), self.codewords.shape[1]),
            )

        docs_per_language = max(4000 // len(self.languages), 20)
        scored = (
            sample_df.where(F.col("place") <= docs_per_language)
            .select("lang", compute_bit_outputs(_sample_excerpt("trial")))
            .toArrow()
        )
        labels = self._numbers(scored[0])
        outputs = pc.list_flatten(scored[1]).to_numpy().reshape(len(scored), -1)
        correct_counts = np.ones(self.codewords.shape)
        np.add.at(correct_counts, labels, outputs * self.codewords[labels] > 0)
        weighted_model = replace(
            self, bit_weights=correct_counts / correct_counts.sum(axis=1, keepdims=True)
        )
        candidates = [
            replace(weighted_model, sharpness=sharpness)
            for sharpness in np.geomspace(1, 64, 25)
        ]
        return max(
            candidates,
            key=lambda model: np.log(
                model.chances(outputs)[np.arange(len(labels)), labels]
            ).sum(),
        )


def design_codewords(language_count: int) -> np.ndarray:
    """Build a code matrix of 1 and -1 with one row per language, aiming to maximise the minimum Hamming distance."""
    if language_count <= MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(language_count - 1, 0))
        return (splits >> np.arange(language_count)[:, None] & 1) * 2.0 - 1

    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], language_count)[:, None],
        math.ceil(10 * math.log2(language_count)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(language_count, 1)].max(),
    )


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram frequencies (lowercased, letters only)."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "   ", ""
    )
    data, offsets = flatten_bytes(padded)
    fourgrams = sliding_ints(data.translate(_LETTERS_ONLY) + b"   ", "<u4")[: len(data)]
    # Skip n-grams that start with two spaces: they are redundant with a later n-gram or cross into the next text.
    is_informative = fourgrams & 0xFFFF != 0x2020
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets)
    )[is_informative]
    fourgrams = fourgrams[is_informative]
    flat_indices = [
        row_offsets
        | (fourgrams & (1 << 8 * ngram_size) - 1) * multiplier >> 32 - FEATURE_BITS
        for ngram_size, multiplier in enumerate(_NGRAM_HASH_MULTIPLIERS, 1)
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * FEATURES
    ).astype(np.float32)
    counts = counts.reshape(len(texts), FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _sample_excerpt(salt: str) -> Column:
    length = 8 + F.pmod(F.xxhash64(F.lit(salt), "draw"), F.lit(EXCERPT_CHARS - 8))
    start = 1 + F.pmod(
        F.xxhash64("draw", F.lit(salt)), F.greatest(F.length("text") - length, F.lit(1))
    )
    return F.substring("text", start.cast("int"), length.cast("int"))
