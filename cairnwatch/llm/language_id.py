"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams (lengths 1 to 3) in lowercased, space-padded
words. The distance from a document to a language is the out-of-place measure: the sum of rank
differences between the two profiles, taken over the n-grams in the document's profile.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnwatch.llm.tally import KeyCounts, find_key_indices
from cairnwatch.llm.tasks import Batches, map_batches, sanitized_text, with_fields
from cairnwatch.operators.rows import top_n_per_key

UNDETERMINED = "und"
# Profiles are collected and broadcast, so high-cardinality label columns are rejected.
MAX_LANGUAGES = 500
CHUNK_CHARACTERS = 2**16
CHARACTER_BITS = 21
SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram rank profiles for a set of languages.

    ``ranks[i, j]`` is the rank of ``ngrams[i]`` in the profile of ``languages[j]``, or -1 if
    absent. An extra sentinel row of -1 represents n-grams that appear in no profile.
    """

    languages: Sequence[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str, document_size: int) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text)
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(document_size, self.size)]
        ]
        ranks = self.ranks[find_key_indices(self.ngrams, profile)]
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(ranks < 0, self.size, rank_diffs).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (self.size * len(profile))


def fit_language_profiles(
    labelled_docs: DataFrame, size: int = 1000
) -> LanguageProfiles:
    """Build a profile of the top ``size`` n-grams per ``lang``, using each row's full ``text``.

    Rows with a null language or no letters are ignored, and duplicate rows are all counted.
    Frequency ties are broken by n-gram length (shortest first), then alphabetically.
    """
    texts = labelled_docs.where(F.isnotnull("lang")).select("lang", sanitized_text())
    partial_counts = map_batches(
        texts, _count_by_language, "lang string, ngram long, count long"
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    ranked = top_n_per_key(counts, ["lang"], [F.desc("count"), "ngram"], size, "rank")
    entries = ranked.limit(MAX_LANGUAGES * size + 1).toArrow()

    languages, columns = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values.")
    ngrams, rows = np.unique(entries["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams) + 1, len(languages)), -1, np.min_scalar_type(-size))
    ranks[rows, columns] = entries["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, document_size: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full ``text``.

    Ties are broken alphabetically by language. Text that is null or has no letters gets ``und``
    and a score of 0, as does every row if ``profiles`` contains no languages.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify_batch(texts: pa.Array) -> Sequence[pa.Array]:
        predictions = [
            profiles_bc.value.nearest(text, document_size) for text in texts.to_pylist()
        ]
        return [
            pa.array([language for language, _ in predictions], pa.string()),
            pa.array([score for _, score in predictions], pa.float64()),
        ]

    return with_fields(
        docs, identify_batch, sanitized_text(), "lang_pred string, score double"
    )


def count_ngrams(text: str) -> KeyCounts:
    """Count the n-grams in ``text``, encoding each as an integer of bit-packed code points."""
    padded, step = f" {text}  ", CHUNK_CHARACTERS
    chunks = (
        padded[start : start + step + 2] for start in range(0, len(padded) - 2, step)
    )
    return KeyCounts.total(KeyCounts.of(_extract_ngrams(chunk)) for chunk in chunks)


def _extract_ngrams(chunk: str) -> np.ndarray:
    """Extract n-grams at each position except the first and last, which only provide context."""
    characters = _build_case_fold_table()[
        np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    ]
    left = characters[:-2]
    middle = characters[1:-1]
    right = characters[2:]
    bigrams = left << CHARACTER_BITS | middle
    trigrams = bigrams << CHARACTER_BITS | right
    in_word = middle != SPACE
    return np.concatenate(
        (middle[in_word], bigrams[in_word | (left != SPACE)], trigrams[in_word])
    )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, folded), np.int64)


def _count_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for language, texts in batch.to_pandas().groupby("lang")["text"]:
            ngrams, counts = count_ngrams(" ".join(texts))
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "ngram": ngrams, "count": counts})
