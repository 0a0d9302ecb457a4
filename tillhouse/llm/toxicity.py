"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

A few words make a long text toxic, so over all words its neighbours would be texts on the same topic. The vector
space therefore has only the terms that a G-test ties to the toxic label (Yang and Pedersen, 1997). A term is a word
or its first few bytes, which catches inflected and compounded forms. The nearest examples vote by their similarity,
and a logistic curve fitted on cross-validated votes turns the votes into a probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.blockmax import BlockMaxIndex, SparseMatrix
from tillhouse.llm.corpus import bounded_sample, configure_session, with_struct_fields
from tillhouse.llm.logistic import fit_logistic, sigmoid
from tillhouse.sources.frames import union_all
from tillhouse.workspace import materialize

STEM_BYTES = (4, 5, 6, 7, 8)
FOLDS = 5

# The least G statistic of a term. Chance alone gets about one term in 30,000 this far.
MIN_G_STATISTIC = 16.0

# A term must also be this many times as common in toxic examples. In a large sample, everyday words pass the test by
# a slight lean; they would blur the neighbours and put nearly every example on every query's posting lists.
MIN_LIFT = 5

_WORD_BYTE_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_CHUNK_BYTES = 1 << 18
_QUERY_BATCH_SIZE = 256
_FILTER_BITS = 20

# With few examples the curve leans on these weights of its intercept, the toxic vote and the clean vote.
_CALIBRATION_PRIOR_MEAN = np.array([-2.0, 6.0, -3.0])
_CALIBRATION_PRIOR_PRECISION = 0.1


@dataclass(frozen=True)
class LabelledExamples:
    """Labelled vectors over one vocabulary, in the order of their ids."""

    ids: np.ndarray
    toxic: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex

    @classmethod
    def of(
        cls, ids: np.ndarray, toxic: np.ndarray, counts: SparseMatrix, idf: np.ndarray
    ) -> Self:
        vectors = tf_idf(counts, idf)
        used, row = np.unique(vectors.row, return_inverse=True)
        return cls(
            ids[used],
            toxic[used],
            idf,
            BlockMaxIndex(vectors._replace(count=len(used), row=row)),
        )

    def nearest(self, counts: SparseMatrix, k: int) -> tuple[np.ndarray, np.ndarray]:
        queries = tf_idf(counts, self.idf)
        turn = np.arange(counts.count) // _QUERY_BATCH_SIZE
        parts = [
            self.index.nearest(_select_rows(queries, turn == now), k)
            for now in range(turn.max(initial=0) + 1)
        ]
        return tuple(np.concatenate(columns) for columns in zip(*parts, strict=True))

    def votes(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Per query a constant, the toxic vote and the clean vote. A neighbour votes with its squared cosine."""
        is_toxic = np.append(self.toxic, False)[rows]
        tallies = [
            np.sqrt((cosines**2 * side).mean(axis=1)) for side in (is_toxic, ~is_toxic)
        ]
        return np.column_stack((np.ones(len(rows)), *tallies))


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    examples: LabelledExamples
    neighbours: int
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        neighbours: int = 10,
        max_examples: int = 20_000,
        max_terms: int = 500,
    ) -> Self:
        """Learn from at most `max_examples` rows of `labels` (`doc_id`, `toxic`), drawn by a hash of the id.

        The model holds at most `max_terms` entries per example. Document frequencies come from all of `docs`. Null
        labels and labels without a document teach nothing; equal texts are one example, toxic if any label says so.
        With no examples every text gets the same low score.
        """
        configure_session(docs.sparkSession)
        known = labels.select(
            "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
        ).dropna()
        drawn = bounded_sample(known, "doc_id", max_examples)
        sample = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(drawn), "doc_id")
            .groupBy("text")
            .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
            .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
        )
        vocabularies = _select_discriminative_terms(sample, max_terms)
        vocabulary = np.unique(np.concatenate(vocabularies))
        idf = _compute_idf(docs, vocabulary)
        idfs = [idf * np.isin(vocabulary, terms) for terms in vocabularies]
        ids, toxic, fold, counts = _collect_examples(sample, vocabulary)

        votes = np.empty((len(ids), len(_CALIBRATION_PRIOR_MEAN)))
        for held_out in range(FOLDS):
            known = fold != held_out
            others = LabelledExamples.of(
                ids[known], toxic[known], _select_rows(counts, known), idfs[held_out]
            )
            votes[~known] = others.votes(
                *others.nearest(_select_rows(counts, ~known), neighbours)
            )
        curve = fit_logistic(
            votes, toxic, _CALIBRATION_PRIOR_MEAN, _CALIBRATION_PRIOR_PRECISION
        )
        return cls(
            vocabulary,
            LabelledExamples.of(ids, toxic, counts, idfs[FOLDS]),
            neighbours,
            curve,
        )

    def score(self, docs: DataFrame, *, evidence: int = 3) -> DataFrame:
        """Add `score`, the probability of being toxic, and `evidence`: the nearest examples, ties to the smaller id.

        Only `text` is read, whole and however long; columns of the new names are replaced, and every row is scored by
        itself, repeated or not. A text that shares no term with any example, such as a null or empty one, has no
        evidence and gets the rate of toxic examples among such texts. An empty table gives an empty one.
        """
        configure_session(docs.sparkSession)
        examples = self.examples

        @F.arrow_udf(
            "score double, evidence array<struct<doc_id: long, similarity: double, toxic: boolean>>"
        )
        def verdicts(texts: pa.Array) -> pa.Array:
            rows, cosines = examples.nearest(
                count_terms(texts, self.vocabulary), self.neighbours
            )
            shown = (rows >= 0) & (np.arange(self.neighbours) < evidence)
            cited = rows[shown]
            found = {
                "doc_id": examples.ids[cited],
                "similarity": cosines[shown],
                "toxic": examples.toxic[cited],
            }
            columns = {
                "score": sigmoid(
                    (examples.votes(rows, cosines) * self.curve).sum(axis=1)
                ),
                "evidence": arrays.to_list_array(
                    pa.record_batch(found).to_struct_array(), shown.sum(axis=1)
                ),
            }
            return pa.record_batch(columns).to_struct_array()

        # Marked so, the function is not copied into filters on its result and run twice.
        return with_struct_fields(docs, verdicts.asNondeterministic()("text"))


def tf_idf(counts: SparseMatrix, idf: np.ndarray) -> SparseMatrix:
    """Unit vectors of (1 + log count) times `idf`. Terms whose `idf` is 0 are left out."""
    row, term, count = (column[idf[counts.term] > 0] for column in counts[1:])
    weight = (1 + np.log(count)) * idf[term]
    return SparseMatrix(
        counts.count, row, term, weight / np.sqrt(np.bincount(row, weight**2))[row]
    )


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> SparseMatrix:
    """How often each text holds each term of a sorted vocabulary."""

    def slot(terms: np.ndarray) -> np.ndarray:
        return (terms.view(np.uint64) * arrays.GOLDEN_GAMMA >> 64 - _FILTER_BITS).view(
            np.int64
        )

    # Most terms are ruled out by one look into this table, before any binary search.
    may_occur = np.zeros(1 << _FILTER_BITS, bool)
    may_occur[slot(vocabulary)] = True
    cells = [np.empty(0, np.int64)]
    for rows, terms in _iter_term_batches(texts):
        likely = np.flatnonzero(may_occur[slot(terms)])
        places = arrays.find_sorted(vocabulary, terms[likely])
        cells.append((rows[likely] << 32 | places)[places >= 0])
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    return SparseMatrix(len(texts), cells >> 32, cells & 0xFFFFFFFF, counts)


def _iter_term_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every occurrence of a term, in lots of rows and 64-bit terms. A text's occurrences of one term share a lot."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")
    for chunk in arrays.chunks(plain, _CHUNK_BYTES):
        words = arrays.split_words(*arrays.flatten_bytes(plain[chunk]), _WORD_BYTE_MASK)
        rows = np.repeat(np.arange(chunk.start, chunk.stop), np.diff(words.bounds))
        yield rows, words.hashes().view(np.int64)
        openings = words.octets[words.starts]
        lengths = words.lengths
        for size in STEM_BYTES:
            long_enough = np.flatnonzero(lengths >= size)
            rows = rows[long_enough]
            openings = openings[long_enough]
            lengths = lengths[long_enough]
            yield rows, (openings & arrays.LOW_BYTE_MASKS[size]).view(np.int64)


def _select_rows(vectors: SparseMatrix, chosen: np.ndarray) -> SparseMatrix:
    row, term, value = (column[chosen[vectors.row]] for column in vectors[1:])
    return SparseMatrix(int(chosen.sum()), np.cumsum(chosen)[row] - 1, term, value)


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[np.ndarray]:
    """The terms most tied to the toxic label with each fold left out in turn, and last with none left out."""

    def sightings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, terms in _iter_term_batches(batch["text"]):
                terms, term_of = np.unique(terms, return_inverse=True)
                cells, _ = np.unique(term_of << 32 | rows, return_counts=True)
                yield batch.select(["fold", "toxic"]).take(
                    cells & 0xFFFFFFFF
                ).append_column("term", terms[cells >> 32])

    tallies = [
        F.count_if((F.col("fold") != fold) & side).alias(f"{name}_{fold}")
        for fold in range(FOLDS + 1)
        for name, side in (("toxic", F.col("toxic")), ("clean", ~F.col("toxic")))
    ]
    totals = sample.agg(*tallies).first()
    evidence = [
        _g_statistic(
            F.col(f"toxic_{fold}"),
            F.col(f"clean_{fold}"),
            totals[f"toxic_{fold}"],
            totals[f"clean_{fold}"],
        )
        for fold in range(FOLDS + 1)
    ]
    terms = materialize(
        sample.mapInArrow(sightings, "fold long, toxic boolean, term long")
        .groupBy("term")
        .agg(*tallies)
        .where(F.col(f"toxic_{FOLDS}") > 1)
        .select("term", F.posexplode(F.array(*evidence)).alias("fold", "evidence"))
        .where(F.col("evidence") >= MIN_G_STATISTIC)
    )
    folds = range(FOLDS + 1)
    best = (
        terms.where(F.col("fold") == fold)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        for fold in folds
    )
    chosen = union_all(best).toArrow()
    return [
        chosen["term"].to_numpy()[chosen["fold"].to_numpy() == fold] for fold in folds
    ]


def _g_statistic(
    toxic: Column, clean: Column, toxic_total: int, clean_total: int
) -> Column:
    """For a term in so many toxic and clean examples; 0 unless it has `MIN_LIFT` among the toxic."""

    def log_likelihood(one: Column, other: Column) -> Column:
        return sum(
            F.when(part > 0, part * F.log(part / (one + other))).otherwise(0)
            for part in (one, other)
        )

    apart = log_likelihood(toxic, clean) + log_likelihood(
        toxic_total - toxic, clean_total - clean
    )
    together = log_likelihood(F.lit(toxic_total), F.lit(clean_total))
    return F.when(
        toxic * clean_total > MIN_LIFT * clean * toxic_total, 2 * (apart - together)
    ).otherwise(0)


def _compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    every_text = len(vocabulary)

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(every_text + 1, np.int64)
        for batch in batches:
            counts += np.bincount(
                count_terms(batch["text"], vocabulary).term, minlength=len(counts)
            )
            counts[every_text] += len(batch)
        yield pa.record_batch({"term": np.arange(len(counts)), "texts": counts})

    summed = (
        docs.select("text")
        .mapInArrow(frequencies, "term long, texts long")
        .groupBy("term")
        .sum("texts")
        .toArrow()
    )
    counts = np.bincount(summed[0].to_numpy(), summed[1].to_numpy(), every_text + 1)
    return 1 + np.log((1 + counts[every_text]) / (1 + counts[:every_text]))


def _collect_examples(
    sample: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, SparseMatrix]:
    """The sample's ids, labels, folds and term counts, in the order of the ids."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_terms(batch["text"], vocabulary)
            lengths = np.bincount(counts.row, minlength=len(batch))
            labelled = batch.select(["doc_id", "toxic", "fold"])
            with_terms = labelled.append_column(
                "terms", arrays.to_list_array(counts.term, lengths)
            )
            yield with_terms.append_column(
                "counts", arrays.to_list_array(counts.value, lengths)
            )

    schema = (
        "doc_id long, toxic boolean, fold long, terms array<long>, counts array<long>"
    )
    table = (
        sample.withColumn("doc_id", F.col("doc_id").cast("long"))
        .mapInArrow(counted, schema)
        .toArrow()
    )
    ids, toxic, fold, terms, counts = (
        column.combine_chunks() for column in table.sort_by("doc_id").columns
    )
    entries = (
        np.array(values)
        for values in (terms.value_parent_indices(), terms.flatten(), counts.flatten())
    )
    return (
        np.array(ids),
        np.array(toxic),
        np.array(fold),
        SparseMatrix(len(table), *entries),
    )
