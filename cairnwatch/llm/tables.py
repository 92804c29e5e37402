"""Schemas and readers for the training corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "embeddings": "vec_id long, embedding array<double>",
    "conversations": "conv_id long, turn long, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

CLEAN = "clean"
LOW_QUALITY = "low_quality"
TOXIC = "toxic"
# Token share of each domain in the training mix. A little low-quality and toxic text is included
# so that the model learns to recognise it.
DOMAIN_WEIGHTS = {CLEAN: 0.94, LOW_QUALITY: 0.05, TOXIC: 0.01}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<table_name>.parquet``, widening numeric types."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``doc_id`` with the ``domain`` derived from its labels, null if undetermined."""
    quality, toxic = F.col("quality"), F.col("toxic")
    domain = F.when(toxic == 1, TOXIC).when(quality == 0, LOW_QUALITY)
    domain = domain.when((quality == 1) & (toxic == 0), CLEAN)
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )
