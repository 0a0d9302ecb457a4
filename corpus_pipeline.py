"""Pipeline that turns raw documents into a tokenized training mix.

Each stage writes its output as Parquet to the cluster's shared storage and the next stage reads it back, so losing an
executor recomputes at most part of one stage. Every stage except the last preserves its input columns, including any
beyond `doc_id`, `text`, `lang`, `source` and `n_chars`. All stages accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import quoted, read_table
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.language import UNDETERMINED, LanguageModel
from tillhouse.llm.mixing import mix_sources, repeat_documents
from tillhouse.llm.pieces import PieceCodec
from tillhouse.llm.queries import MIX_SETTINGS
from tillhouse.llm.repeats import remove_repeats
from tillhouse.workspace import resolve_output_folder


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is undetermined (null text or no letters) or ambiguous.

    The model is trained on the labelled documents. If there are none, only documents without letters are dropped.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions = model.identify(docs.select("text", F.struct("*").alias("document")))
    return predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")
    ).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8. This stage also drops
    rows with a null id and deduplicates rows that share an id.
    """
    return _select_input_columns(
        docs, drop_near_duplicates(docs, shingle_words=5, similarity=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, dropping documents this leaves blank."""
    deduped = remove_repeats(
        docs.select(
            "doc_id",
            "text",
            F.struct(*map(quoted, docs.drop("text").columns)).alias("rest"),
        )
    )
    remaining = deduped.where(
        (F.size("spans") == 0) | F.col("text").rlike(r"\S")
    ).select("text", "rest.*")
    return _select_input_columns(
        docs, remaining.withColumn("n_chars", F.length("text").cast("long"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mix weights, emitting zero to two copies of each. Documents without words get zero."""
    return _select_input_columns(
        docs, repeat_documents(docs, mix_sources(docs, **MIX_SETTINGS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with SentencePiece token ids (null for null text) and flag whether they decode back to it."""
    return (
        PieceCodec()
        .encode(docs)
        .withColumn("n_tokens", F.array_size("token_ids"))
        .drop("text")
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, *, store_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each stage's output to a folder in `store_dir`."""
    output_dir = resolve_output_folder(spark, store_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _select_input_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(*map(quoted, docs.columns))
