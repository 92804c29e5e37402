"""Builders for small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cairnwatch.llm.tables import SCHEMAS
from tests.builders import make_df

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    "anchor block check content copied copies count decoded digest domain feature group in_target "
    "is_query kept lang_pred n_shingles n_tokens other_id part perspective piece pii_spans "
    "position rank rate redacted region removed score shard speaker token_ids words _key _salt"
).split()


def documents(spark, texts):
    """Create documents with IDs from 0, plus columns that collide with operator column names."""
    return with_clashing_columns(
        make_df(spark, SCHEMAS["documents"], list(enumerate(texts)))
    )


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("clash") for name in CLASHING_NAMES})


def words(
    n_words,
    seed,
    syllables=("ka", "lo", "mi", "ne", "su", "té", "vo", "ri", "pa", "du"),
):
    """Generate random words with few duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(n_words, seed):
    return " ".join(words(n_words, seed))


def replace_random_words(text, n_edits, seed):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    tokens, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def read_sample_rows(data_dir, table_name):
    """Read a sample table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
