"""Tokenize a batch of texts into hashed words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cairnwatch.llm.tasks import lengths_to_offsets


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words in order, and the offsets that delimit each text.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded_tokens = tokens.values.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded_tokens.dictionary.to_numpy(False)), np.uint64
    )
    word_hashes = vocab_hashes.view(np.int64)[
        encoded_tokens.indices.to_numpy()[is_word]
    ]
    return word_hashes, lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
