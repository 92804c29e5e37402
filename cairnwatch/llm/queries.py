"""Queries that run each operator with production parameters on a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.llm import byte_bpe
from cairnwatch.llm.chat import render_speaker_perspectives
from cairnwatch.llm.collision_search import approximate_top_k
from cairnwatch.llm.cross_entropy import cross_entropy_difference
from cairnwatch.llm.language_id import identify_language, fit_language_profiles
from cairnwatch.llm.mixing import resample_to_weights
from cairnwatch.llm.near_duplicates import find_near_duplicates
from cairnwatch.llm.personal_data import KINDS, detect_pii
from cairnwatch.llm.repeated_passages import remove_repeated_passages
from cairnwatch.llm.tables import (
    CLEAN,
    DOMAIN_WEIGHTS,
    read_corpus_table,
    read_domain_labels,
)
from cairnwatch.llm.threshold_search import exact_top_k
from cairnwatch.llm.vector_tiles import filter_valid_vectors
from cairnwatch.operators.joins import lookup_join


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of their four-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.8
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count in the target mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixture = resample_to_weights(
        docs, read_domain_labels(spark, data_dir), DOMAIN_WEIGHTS
    )
    posteriors = [
        F.col("posterior")[domain].alias(f"p_{domain}") for domain in DOMAIN_WEIGHTS
    ]
    return mixture.select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    plain_spans = F.filter("pii_spans", lambda span: ~span.disguised)
    return detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours of every 50th vector, quantising components to 1/256."""
    vectors = filter_valid_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    quantised = vectors.withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(256 * x))
    )
    return exact_top_k(quantised, quantised.filter(F.col("vec_id") % 50 == 0), k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = identify_language(
        docs, fit_language_profiles(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as masked training text, once per participant."""
    return render_speaker_perspectives(
        read_corpus_table(spark, data_dir, "conversations")
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the clean subset and the full corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled = lookup_join(
        docs, read_domain_labels(spark, data_dir), ["doc_id"], "left"
    )
    return cross_entropy_difference(labelled, F.col("domain") == CLEAN)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's removal stats and digest."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=400
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return byte_bpe.encode_and_decode(docs, byte_bpe.read_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours of every 20th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return approximate_top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)
