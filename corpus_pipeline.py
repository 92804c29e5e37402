"""From raw documents to token ids: language, near copies, personal data, mixing and encoding.

Each stage consumes the previous stage's output. All but the last preserve the document schema.
Run it with ``spark-submit corpus_pipeline.py FOLDER OUTPUT``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.llm import byte_bpe
from cairnwatch.llm.language_id import identify_language, fit_language_profiles
from cairnwatch.llm.mixing import resample_to_weights
from cairnwatch.llm.near_duplicates import find_near_duplicates
from cairnwatch.llm.personal_data import detect_pii
from cairnwatch.llm.tables import (
    DOCUMENT_COLUMNS,
    DOMAIN_WEIGHTS,
    read_corpus_table,
    read_domain_labels,
)
from cairnwatch.operators.joins import lookup_join
from cairnwatch.session import get_session
from cairnwatch.sources.workspace import stage

# Prose in a profiled language scores about 0.9. Text in a script that no profile covers scores 0.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in one of the labelled languages and set ``lang`` to the predicted language.

    Documents with null text or no letters are dropped. If no document has a label, no profiles can
    be fitted and all documents are kept.
    """
    profiles = fit_language_profiles(docs)
    if not profiles.languages:
        return docs.select(*DOCUMENT_COLUMNS)
    identified_docs = identify_language(docs, profiles).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_docs.withColumn("lang", F.col("lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Documents with no words or no id are not clustered and are kept. Rows that share an id are kept
    or dropped together.
    """
    clusters = find_near_duplicates(docs, width=5, threshold=0.8)
    duplicate_ids = stage(clusters.filter(~F.col("kept")).select("doc_id"))
    return _exclude_documents(docs, duplicate_ids)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace plain or obfuscated PII with placeholder tags. Rows without PII are unchanged."""
    n_chars = F.when(F.size("pii_spans") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    redacted = detect_pii(docs).withColumns(
        {"text": F.col("redacted"), "n_chars": n_chars}
    )
    return redacted.select(*DOCUMENT_COLUMNS)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weights. Documents are never upsampled.

    Rows that share an id are kept or dropped together, and rows without an id are kept.
    """
    resampled = resample_to_weights(
        docs, read_domain_labels(spark, sf_dir), DOMAIN_WEIGHTS, max_rate=1.0
    )
    return _exclude_documents(
        docs, stage(resampled.filter(F.col("copies") == 0).select("doc_id"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids`` and flag whether it round-trips. Null text counts as empty."""
    encoded = byte_bpe.encode_and_decode(docs, byte_bpe.read_vocabulary())
    round_trip = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        n_tokens,
        "token_ids",
        round_trip.alias("round_trip"),
    )


def _exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    return lookup_join(docs.select(*DOCUMENT_COLUMNS), excluded_ids, ["doc_id"], "anti")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_domains),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_transforms, final_transform = (transform for _, transform in STAGES)
    for transform in intermediate_transforms:
        docs = stage(transform(spark, docs, sf_dir))
    return final_transform(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline on the input directory given on the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(get_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
