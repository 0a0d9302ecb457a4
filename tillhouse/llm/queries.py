"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import chat, jaccard, mixing, quality, repeats
from tillhouse.llm.corpus import in_fold, read_table
from tillhouse.llm.extraction import Extractor
from tillhouse.llm.language import LanguageModel
from tillhouse.llm.neighbours import GraphIndex
from tillhouse.llm.pieces import PieceCodec
from tillhouse.llm.toxicity import ToxicityModel

# Training mix: weights cycle through 5, 2 and 1 over the sources in name order, targeting 1.5x the corpus size.
MIX_SETTINGS = {"weights": (5, 2, 1), "scale": 1.5, "max_epochs": 2}


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *stat_cols, "base_failed", "kept"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding the embedding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % 20 == 0), 20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), **MIX_SETTINGS)
    sampled_words = F.col("size") * F.col("copies")
    return mix.documents.join(
        F.broadcast(mix.sources), F.col("sources")[0].eqNullSafe(F.col("source"))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 4, 2)
    )
    predictions = LanguageModel.fit(docs.where("NOT held_out")).identify(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "runner_up", "ambiguous"
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, with reference-library parity and round-trip checks."""
    encoded = PieceCodec().encode(read_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id",
        F.array_size("token_ids").alias("n_tokens"),
        "token_ids",
        "parity",
        "round_trip",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once per participant, with the spans to use as training targets."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity of at least 0.9 on 3-word shingles, and count each one's matches."""
    return jaccard.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's toxicity score and nearest examples, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    scored = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = Extractor.fit(pages).extract(pages)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in earlier documents; return removal counts and a hash of what remains."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (F.length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
