"""An exact edit-distance join that uses blocking to avoid comparing all pairs.

If a word is split into ``max_edits + 3`` segments, at least three are unedited and shift only
slightly. Only strings that share three segments are therefore compared. This blocking key is cheap
to compute and keeps most blocks small.

Large sets of similar names, such as "baita numero 1" to "baita numero 99999", still share three
segments. These oversized blocks fall back to deletion neighbourhoods, which are more expensive but
more selective: two strings within ``max_edits`` become equal after deleting at most that many
characters from each (Bocek, Hunt and Stiller, 2007).
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnwatch.operators.joins import lookup_join
from cairnwatch.operators.rows import repartition_across_cores, repartition_if_needed
from cairnwatch.schemas import LONG
from cairnwatch.sources.workspace import stage

SHARED_SEGMENTS = 3
MAX_BLOCK_SIZE = 64


def fuzzy_join(
    queries: DataFrame,
    words: DataFrame,
    max_edits: int,
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return every ``query`` and ``word`` pair within ``max_edits``, with its ``edit_distance``.

    An edit inserts, deletes or replaces one code point. Strings must be unique within each input;
    other columns are preserved. The result may contain duplicate pairs. ``max_block_size`` only
    affects performance.
    """
    queries = _with_parity_mask(queries, "query")
    words = _with_parity_mask(words, "word")
    query_blocks = _block_by_segments(queries, "query", max_edits, growths=(-1, 0, 1))
    word_blocks = _block_by_segments(words, "word", max_edits, growths=(0,))

    # A block is oversized if scanning it costs more than generating all deletion variants.
    size_limit = max_block_size + F.pow(F.max(F.length("word")) / 2, max_edits)
    blocks = word_blocks.groupBy("_block").agg(
        (F.count("*") > size_limit).alias("crowded")
    )
    oversized = stage(blocks.filter("crowded").select("_block"))
    if oversized.isEmpty():
        return _verify_candidate_pairs(query_blocks, word_blocks, max_edits)

    def reblock_by_deletions(
        df: DataFrame, columns: list[str], text_col: str
    ) -> DataFrame:
        oversized_rows = lookup_join(df, oversized, ["_block"], "semi").select(columns)
        return _block_by_deletions(
            repartition_across_cores(oversized_rows, text_col).distinct(),
            text_col,
            max_edits,
        )

    segment_matches = _verify_candidate_pairs(
        query_blocks, lookup_join(word_blocks, oversized, ["_block"], "anti"), max_edits
    )
    deletion_matches = _verify_candidate_pairs(
        reblock_by_deletions(query_blocks, queries.columns, "query"),
        reblock_by_deletions(word_blocks, words.columns, "word"),
        max_edits,
    )
    return segment_matches.unionByName(deletion_matches)


def _with_parity_mask(df: DataFrame, text_col: str) -> DataFrame:
    """Add a bitmask of the characters with odd counts, then stage and repartition if needed."""

    def toggle_bit(mask: Column, char: Column) -> Column:
        return mask.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast(LONG), F.hash(char))
        )

    parity = F.aggregate(F.split(text_col, ""), F.lit(0).cast(LONG), toggle_bit)
    return repartition_if_needed(
        stage(df.withColumn(f"_{text_col}_parity", parity)), by=text_col
    )


def _verify_candidate_pairs(
    queries: DataFrame, words: DataFrame, max_edits: int
) -> DataFrame:
    """Join on ``_block`` and keep the pairs within ``max_edits``."""
    # An edit flips at most two bits, and a bit count is far cheaper than Levenshtein distance.
    differing_bits = F.bit_count(
        F.col("_query_parity").bitwiseXOR(F.col("_word_parity"))
    )
    distance = F.when(
        differing_bits <= 2 * max_edits, F.levenshtein("query", "word", max_edits)
    )
    return (
        # Force a sort-merge join: the planner underestimates the size of both exploded inputs.
        queries.join(words.hint("shuffle_merge"), "_block")
        .withColumn("edit_distance", distance)
        .filter(F.col("edit_distance") >= 0)
        .drop("_block", "_query_parity", "_word_parity")
    )


def _block_by_segments(
    df: DataFrame, text_col: str, max_edits: int, growths: tuple[int, ...]
) -> DataFrame:
    """Emit a ``_block`` key for each possible layout of a word's unedited segments in the text."""
    layout = F.col("_layout")
    word_length = F.length(text_col) - layout[0]
    num_segments = max_edits + SHARED_SEGMENTS
    signature = [word_length]
    for i in range(1, 1 + SHARED_SEGMENTS):
        segment, shift = layout[i], layout[i + SHARED_SEGMENTS]
        start, end = (
            (word_length * boundary / num_segments).cast("int")
            for boundary in (segment, segment + 1)
        )
        signature += [segment, F.substr(text_col, start + shift + 1, end - start)]
    layouts_sql = ", ".join(
        f"array{values}" for values in _enumerate_segment_layouts(max_edits, growths)
    )
    return (
        df.withColumn("_layout", F.explode(F.expr(f"array({layouts_sql})")))
        .withColumn("_block", F.xxhash64(*signature))
        .drop("_layout")
    )


def _enumerate_segment_layouts(
    max_edits: int, growths: tuple[int, ...]
) -> list[tuple[int, ...]]:
    """List the possible layouts when each edited segment changes length by one of ``growths``.

    A layout contains the total length change, the unedited segments' indices, and their shifts.
    """
    segments = range(max_edits + SHARED_SEGMENTS)
    layouts = set()
    for edited in combinations(segments, max_edits):
        unedited = [segment for segment in segments if segment not in edited]
        for deltas in product(growths, repeat=max_edits):
            segment_deltas = dict(zip(edited, deltas, strict=True))
            shifts = [
                sum(segment_deltas[e] for e in edited if e < segment)
                for segment in unedited
            ]
            layouts.add((sum(deltas), *unedited, *shifts))
    return sorted(layouts)


def _block_by_deletions(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Emit a ``_block`` key for each variant of the text with at most ``max_edits`` deletions."""
    variant = F.col("_rest")
    prefix_len = F.col("_kept")
    df = df.withColumns({"_rest": F.col(text_col), "_kept": F.lit(0)})
    for _ in range(max_edits):
        df = df.withColumn(
            "_kept", F.explode(F.sequence(prefix_len, F.length(variant)))
        )
        df = df.withColumn(
            "_rest",
            F.concat(F.left(variant, prefix_len), F.substr(variant, prefix_len + 2)),
        )
    return df.withColumn("_block", F.xxhash64(variant)).drop("_rest", "_kept")
