"""Remove long repeated passages from a corpus using suffix arrays (Lee et al., 2022).

A suffix array of the whole corpus would not fit in one task. It is not needed either: only
suffixes that start with the same window of bytes have to be in the same partition.

1. Split texts into segments so that identical windows get the same anchor. Shuffle only anchors
   and digests at first, and drop anchors that occur once, as they cannot indicate a repeat.
2. Fetch each distinct segment of the remaining anchors once and partition by anchor. Each task
   finds repeated windows using a suffix array and its longest common prefix (LCP) array.
3. If an anchor has too many bytes for one task, first split its segments again using longer
   anchors. The longest is the window itself, which leaves one distinct segment per anchor.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cairnwatch.llm.segments import MAX_WINDOW, Segments, split_into_segments
from cairnwatch.llm.suffix_array import SuffixArray
from cairnwatch.llm.tasks import Batches, map_batches, lengths_to_offsets
from cairnwatch.operators.joins import lookup_join, salted_join
from cairnwatch.sources.workspace import stage

# Target input size of one suffix array. The actual size is at most twice this.
BUCKET_BYTES = 2**19


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes of each row.

    A byte of the UTF-8 ``text`` is removed if it is in a substring of ``window`` bytes that also
    occurs elsewhere, in this or another document. All occurrences are removed, including the first.
    Spans are maximal, sorted and end-exclusive, and may split a multi-byte character.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows
    count as repeats. Rows with a null or duplicate id are still evaluated on their own text.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {MAX_WINDOW}.")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    piece_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash(content).alias("check")
    )
    texts_df = docs_df.select(piece_key.alias("piece"), content.alias("content"))
    anchor_lengths = sorted({window // 4 + 1, window - window // 25, window})
    pieces_df = texts_df.withColumn("copied", F.lit(False))
    spans_by_piece = _find_repeated_spans(
        pieces_df, window, anchor_lengths, bucket_bytes
    ).groupBy("piece")
    removed_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
        "removed"
    )

    joined_df = lookup_join(
        texts_df, stage(spans_by_piece.agg(removed_spans)), ["piece"], "left"
    )
    joined_df = joined_df.withColumn("removed", F.coalesce("removed", F.array()))
    n_bytes = F.octet_length("content").cast("long").alias("n_bytes")
    return joined_df.select(
        "piece.doc_id", n_bytes, "removed", _retained_bytes().alias("kept")
    )


def _find_repeated_spans(
    pieces_df: DataFrame, window: int, anchor_lengths: Sequence[int], bucket_bytes: int
) -> DataFrame:
    """Return ``piece``, ``start`` and ``end`` of the maximal spans covered by repeated windows.

    ``pieces_df`` has ``content``. A row flagged ``copied`` represents several identical pieces.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    segment_func = partial(_segment_batches, window=window, anchor_length=anchor_length)
    schema = (
        f"piece {pieces_df.schema['piece'].dataType.simpleString()}, copied boolean, "
        "start long, length long, anchor long, recurs boolean, digest binary"
    )
    occurrences_df = stage(
        _filter_shared_anchors(stage(map_batches(pieces_df, segment_func, schema)))
    )
    distinct_segments_df = stage(
        occurrences_df.groupBy("digest", "anchor", "length").agg(
            F.min(F.struct("piece", "start")).alias("source"),
            ((F.count("*") > 1) | F.some("copied")).alias("copied"),
        )
    )
    anchor_sizes_df = distinct_segments_df.groupBy("anchor").agg(
        F.sum("length").alias("bytes")
    )
    skewed_anchors_df = stage(
        anchor_sizes_df.filter(F.col("bytes") > bucket_bytes).select("anchor")
    )
    segments_df = _with_content(distinct_segments_df, pieces_df)
    if skewed_anchors_df.isEmpty() or not remaining_lengths:
        repeats_df = _find_repeats_by_anchor(segments_df, window, bucket_bytes)
    else:
        flagged_df = lookup_join(
            segments_df,
            skewed_anchors_df.withColumn("heavy", F.lit(True)),
            ["anchor"],
            "left",
        )
        segments_df = stage(flagged_df)
        skewed_segments_df = segments_df.filter("heavy").select(
            "piece", "content", "copied"
        )
        repeats_df = _find_repeats_by_anchor(
            segments_df.filter(F.isnull("heavy")), window, bucket_bytes
        )
        repeats_df = repeats_df.unionByName(
            _find_repeated_spans(
                skewed_segments_df, window, remaining_lengths, bucket_bytes
            )
        )

    joined_df = salted_join(
        occurrences_df, stage(repeats_df).toDF("digest", "from", "to"), ["digest"]
    )
    start, end = (F.col("start") + F.col(name) for name in ("from", "to"))
    return _merge_spans(
        joined_df.select("piece", start.alias("start"), end.alias("end"))
    )


def _filter_shared_anchors(occurrences_df: DataFrame) -> DataFrame:
    """Keep the segment occurrences whose anchor appears more than once."""
    is_shared = (F.count("*") > 1) | F.some(F.col("recurs") | F.col("copied"))
    shared_anchors_df = (
        occurrences_df.groupBy("anchor").agg(is_shared.alias("shared")).filter("shared")
    )
    return salted_join(
        occurrences_df, stage(shared_anchors_df.select("anchor")), ["anchor"], "semi"
    )


def _with_content(distinct_segments_df: DataFrame, pieces_df: DataFrame) -> DataFrame:
    """Slice each distinct segment from one of its sources, as a new piece keyed by its digest."""
    request = F.struct("digest", "anchor", "copied", "source.start", "length")
    requests_df = distinct_segments_df.groupBy("source.piece").agg(
        F.collect_list(request).alias("request")
    )
    sources_df = pieces_df.drop("copied").join(requests_df, "piece")
    contents = _slice_content(F.col("request.start"), F.col("request.length")).alias(
        "content"
    )
    return sources_df.select(F.inline(F.arrays_zip("request", contents))).select(
        F.col("request.digest").alias("piece"),
        "request.anchor",
        "request.copied",
        "content",
    )


def _find_repeats_by_anchor(
    segments_df: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    partitioned_df = segments_df.select(
        "piece", "anchor", "copied", "content"
    ).repartition("anchor")

    def find_repeats(batches: Batches) -> Batches:
        return (
            _find_bucket_repeats(bucket, window)
            for bucket in _bucket_by_anchor(batches, bucket_bytes)
        )

    schema = "piece binary, start long, end long"
    return map_batches(
        partitioned_df.sortWithinPartitions("anchor"), find_repeats, schema
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each piece."""
    window_spec = Window.partitionBy("piece").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans_df.withColumn("opens", F.col("start") > previous_max_end)
    runs = runs.withColumn("run", F.count_if("opens").over(window_spec)).groupBy(
        "piece", "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _retained_bytes() -> Column:
    """Return ``content`` without the ``removed`` spans."""
    starts = F.array_prepend("removed.end", F.lit(0).cast("long"))
    ends = F.array_append("removed.start", F.octet_length("content").cast("long"))
    slices = _slice_content(
        starts, F.zip_with(starts, ends, lambda start, end: end - start)
    )
    # Casting between string and binary preserves the bytes, even if they are not valid UTF-8.
    return F.array_join(slices.cast("array<string>"), "").cast("binary")


def _slice_content(starts: Column, lengths: Column) -> Column:
    """Return the slices of ``content`` with the given starts and lengths.

    Every reference to a binary column copies it, so it is bound once via a single-element array.
    """

    def extract_slices(content: Column) -> Column:
        return F.zip_with(
            starts,
            lengths,
            lambda start, length: F.substring(content, start + 1, length),
        )

    return F.transform(F.array("content"), extract_slices)[0]


def _segment_batches(batches: Batches, window: int, anchor_length: int) -> Batches:
    for batch in batches:
        row_indices, segment_chunks, digests = [], [], []
        for row_index, content in enumerate(batch["content"].to_pylist()):
            for segments in split_into_segments(content, window, anchor_length):
                spans = zip(segments.start.tolist(), segments.length.tolist())
                digests += [
                    xxh3_128_digest(content[start : start + size])
                    for start, size in spans
                ]
                row_indices += [row_index] * len(segments.start)
                segment_chunks.append(segments)
        if segment_chunks:
            source_rows = batch.select(["piece", "copied"]).take(row_indices)
            columns = [
                *source_rows.columns,
                *map(np.concatenate, zip(*segment_chunks)),
                digests,
            ]
            yield pa.record_batch(
                columns, [*source_rows.column_names, *Segments._fields, "digest"]
            )


def _bucket_by_anchor(batches: Batches, bucket_bytes: int) -> Batches:
    """Regroup segments sorted by anchor into buckets, keeping each anchor in a single bucket."""
    pending = []
    for batch in batches:
        segments = pa.concat_batches([*pending, batch])
        _, anchor_starts = np.unique(segments["anchor"].to_numpy(), return_index=True)
        offsets = lengths_to_offsets(pc.binary_length(segments["content"]).to_numpy())
        _, first_anchor_indices = np.unique(
            offsets[anchor_starts] // bucket_bytes, return_index=True
        )
        bucket_starts = anchor_starts[first_anchor_indices].tolist()
        yield from (segments[start:end] for start, end in pairwise(bucket_starts))
        pending = [segments[bucket_starts[-1] :]]
    yield from pending


def _find_bucket_repeats(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans covered by runs of repeated windows in one bucket's segments."""
    data = np.frombuffer(b"".join(segments["content"].to_pylist()), np.uint8)
    lengths = pc.binary_length(segments["content"]).to_numpy()
    offsets = lengths_to_offsets(lengths)
    mask_run_lengths = np.column_stack(
        (lengths - window + 1, np.full_like(lengths, window - 1))
    )
    is_window_start = np.repeat(
        np.tile([True, False], len(lengths)), mask_run_lengths.ravel()
    )

    suffixes = SuffixArray(data, is_window_start, window)
    matches_next = suffixes.common_prefixes() == window
    # Segments were deduplicated, so every window of one that had duplicates is a repeat.
    is_repeated = is_window_start & np.repeat(
        segments["copied"].to_numpy(False), lengths
    )
    is_repeated[suffixes.order[:-1][matches_next]] = is_repeated[
        suffixes.order[1:][matches_next]
    ] = True

    continues_run = np.concatenate(
        ([False], is_repeated[:-1] & is_repeated[1:], [False])
    )
    continues_run[offsets] = False
    run_starts = np.flatnonzero(is_repeated & ~continues_run[:-1])
    run_ends = np.flatnonzero(is_repeated & ~continues_run[1:])
    segment_indices = offsets.searchsorted(run_starts, "right") - 1
    spans = {
        "start": run_starts - offsets[segment_indices],
        "end": run_ends - offsets[segment_indices] + window,
    }
    return pa.record_batch({"piece": segments["piece"].take(segment_indices), **spans})
