"""The corpus operators on whole stored tables, with their production settings.

Every function takes the session and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmetrics.llm import (
    bpe,
    decontamination,
    filter_audit,
    language_id,
    language_model,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeated_text,
    secrets,
    token_counts,
    toxicity,
)
from plugmetrics.llm.sampling import remainder
from plugmetrics.session import checkpoint_root
from plugmetrics.sources.readings import table_path

SEQUENCE_TOKENS = 2048
TOXIC_FROM = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that carry one."""
    documents = _table(spark, data_dir, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    known = documents.filter(~held_out).select("doc_id", F.col("lang").alias("label"))
    found = language_id.identify_language(
        documents.select("doc_id", "text", held_out.alias("held_out")),
        language_id.language_dictionaries(documents, known),
    )
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), "score", "accepted")


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    checkpoint_root(spark)
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = remainder(F.col("doc_id"), 3) == 1
    known = labels.filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(
        documents.select("doc_id", "text", held_out.alias("held_out")), toxicity.fit_toxicity(documents, known)
    )
    return scored.select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and whether they pass 512."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, bpe.tokenizer_json("byte_bpe_50k.json"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack(_table(spark, data_dir, "documents"))


def pack(documents: DataFrame) -> DataFrame:
    """Tokenize once, keep the pieces' sizes in the shared folder, and pack them."""
    checkpoint_root(documents.sparkSession)
    pieces = packing.tokenize_pieces(documents, bpe.tokenizer_json("word_bpe_49k.json"), SEQUENCE_TOKENS)
    packed = packing.pack_pieces(pieces.checkpoint(), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    embeddings = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(embeddings.filter(F.col("vec_id") % 50 == 0), embeddings, k=5)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, co-trained on four fifths of the labelled ones."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    known = labels.filter(remainder(F.col("doc_id"), 5) != 1).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(documents, quality.fit_quality(documents, known))
    held_out = (remainder(F.col("doc_id"), 5) == 1).alias("held_out")
    return scored.select("doc_id", held_out, "text_score", "page_score", "score", (F.col("score") >= 0.5).alias("keep"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    checkpoint_root(spark)
    return decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by sets of three-word n-grams that are equal to 90 percent."""
    checkpoint_root(spark)
    return near_duplicates.find_near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=90)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from four fifths of them."""
    checkpoint_root(spark)
    documents = _table(spark, data_dir, "documents")
    held_out = remainder(F.col("doc_id"), 5) == 1
    scored = language_model.score_documents(documents, documents.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing 50-byte strings of earlier documents does to every document."""
    found = repeated_text.remove_repeats(_table(spark, data_dir, "documents"), threshold=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def filter_overlap_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order they could run in."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def secrets_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets every document holds, and where; ``base_sha256`` leaves out those found by guess cost."""
    checkpoint_root(spark)
    documents = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(documents, secrets.common_words(documents))
    patterns = F.filter("secrets", lambda span: span["kind"] != "guess")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    return found.select(
        "doc_id",
        *(count(kind) for kind in ("assign", "access", "hex")),
        F.sha2(listed(patterns), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("guess"),
    )
