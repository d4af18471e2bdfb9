"""Exact substring deduplication across a corpus, using a sparse suffix array.

A full suffix array would be many times larger than the corpus. This one holds only the suffixes
that start at an anchor, and is partitioned by that anchor:

1. Count anchor hashes to find repeated anchors. No other fragment can contain a duplicate.
2. Shuffle the fragments around these anchors by anchor.
3. Sort the suffixes that run right and left from each anchor. Two windows are equal if and only if
   the verified longest common prefixes on both sides are long enough.
4. Join the spans of all later occurrences back to their documents and remove them.

Skewed anchors, such as those in boilerplate, are never sent to a single task. Their fragments are
deduplicated, keeping the first occurrence, and then repartitioned by wider anchors.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.anchors import AnchorFragmenter, Fragments
from orderlens.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    list_lengths,
    lengths_to_offsets,
    repeat_indices,
    run_offsets,
    substrings,
    text_slices,
)
from orderlens.llm.rows import SLICE_BYTES, make_batched_udf, row_key, utf8_bytes
from orderlens.llm.suffix_sort import SuffixSorter
from orderlens.operators.joins import skew_aware_join
from orderlens.sources.scratch import materialize_to_parquet

# Anchor counting packs a location into one integer: a document hash, and the position in these bits.
# Collisions are harmless: they only let extra candidate fragments through.
_POSITION_MASK = 0xFFFF

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_rows: int = 4096,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Substrings
    may overlap, never cross documents and are matched against the original input. Two columns are
    added or replaced: ``removed`` lists the maximal removed spans as byte offsets, end exclusive,
    and ``kept`` holds the remaining bytes, which may not be valid UTF-8.

    All rows are preserved. Null text is treated as empty. Null ids sort last, and distinct rows with
    the same id are ordered by hash. Fully duplicate rows count as one document and get the same
    result. ``group_rows`` limits the fragments sorted per anchor, and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    key = row_key(documents, id_column, text_column).alias("key")
    texts = documents.select(key, utf8_bytes(text_column).alias("bytes"))
    spans = _find_duplicate_spans(texts, min_bytes, group_rows)
    spans_by_doc = spans.groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )

    rows = documents.select(
        key, F.struct("*").dropFields("removed", "kept").alias("row")
    )
    remove_spans_udf = make_batched_udf(_cut_out, f"removed {_SPANS_TYPE}, kept binary")
    result = remove_spans_udf(utf8_bytes(f"row.{text_column}"), "spans")
    joined = skew_aware_join(rows, materialize_to_parquet(spans_by_doc), "key")
    return joined.select("row.*", F.inline(F.array(result)))


def _find_duplicate_spans(
    texts: DataFrame, window_size: int, group_rows: int
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of spans that together cover all duplicate windows."""
    anchor_widths = _anchor_widths(window_size)
    segments = _with_duplicate_anchors(texts, window_size, anchor_widths[0])
    span_dfs, candidate_dfs = [], []
    for anchor_width in anchor_widths:
        fragments = materialize_to_parquet(
            _extract_fragments(segments, window_size, anchor_width)
        )
        span_dfs.append(fragments.filter("bytes IS NULL"))
        fragments = fragments.filter("bytes IS NOT NULL")
        anchor_counts = fragments.groupBy("anchor").count()
        skewed_anchors = materialize_to_parquet(
            anchor_counts.filter(F.col("count") > group_rows)
        )
        if skewed_anchors.isEmpty():
            candidate_dfs.append(fragments)
            break
        with_counts = skew_aware_join(fragments, skewed_anchors, "anchor")
        candidate_dfs.append(with_counts.filter("count IS NULL").drop("count"))
        segments, duplicates = _split_duplicate_fragments(
            with_counts.filter("count > 0")
        )
        span_dfs.append(duplicates)
    matched_spans = _sort_and_compare(
        reduce(DataFrame.unionByName, candidate_dfs), window_size
    )
    span_dfs.append(materialize_to_parquet(matched_spans))
    return reduce(
        DataFrame.union, (df.select("key", "start", "end") for df in span_dfs)
    )


def _split_duplicate_fragments(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fragments into first occurrences and duplicates, without sending a group to one task."""
    fragments = materialize_to_parquet(fragments.select("key", "start", "end", "bytes"))
    location = F.struct(F.isnull("key.id").alias("is_unnamed"), "key", "start")
    originals = materialize_to_parquet(
        fragments.groupBy("bytes").agg(F.min(location).alias("first"))
    )
    duplicates = skew_aware_join(fragments, originals, "bytes").filter(
        location != F.col("first")
    )
    return originals.select("first.key", "first.start", "bytes"), duplicates


def _anchor_widths(window_size: int) -> list[int]:
    """Return increasing anchor widths, ending with the full window size."""
    margins = [window_size * 2 // 3]
    while margins[-1]:
        margins.append(margins[-1] // 5)
    return [window_size - margin for margin in margins]


def _with_duplicate_anchors(
    texts: DataFrame, window_size: int, anchor_width: int
) -> DataFrame:
    """Filter to texts that contain repeated anchors, and add those anchors' ``positions``."""
    texts = texts.withColumn("document", F.xxhash64("key").bitwiseAND(~_POSITION_MASK))

    def list_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragmenter = AnchorFragmenter(window_size, anchor_width)
        for batch in batches:
            data, offsets = byte_view(batch["bytes"])
            for frags in fragmenter.fragments(data, offsets):
                locations = batch["document"].to_numpy()[
                    frags.text
                ] | _anchor_positions(frags, offsets)
                _, first_idx, counts = np.unique(
                    frags.anchor, return_index=True, return_counts=True
                )
                # Pre-aggregate to avoid skew: an anchor's first occurrence carries its count for
                # the batch, and the other occurrences can go to any partition.
                partition_keys = locations.copy()
                occurrences = np.full(len(locations), 2)
                partition_keys[first_idx], occurrences[first_idx] = (
                    frags.anchor[first_idx],
                    counts,
                )
                yield pa.record_batch(
                    {"route": partition_keys, "place": locations, "seen": occurrences}
                )

    duplicate_positions = (
        texts.select("document", "bytes")
        .mapInArrow(list_anchors, "route long, place long, seen long")
        .withColumn("seen", F.sum("seen").over(Window.partitionBy("route")))
        .filter("seen > 1")
        .groupBy(F.col("place").bitwiseAND(~_POSITION_MASK).alias("document"))
        .agg(F.expr(f"collect_set(int(place & {_POSITION_MASK})) AS positions"))
    )
    joined = texts.join(materialize_to_parquet(duplicate_positions), "document")
    return joined.select(
        "key", F.lit(0).cast("long").alias("start"), "bytes", "positions"
    )


def _anchor_positions(frags: Fragments, offsets: np.ndarray) -> np.ndarray:
    return (frags.anchor_start - offsets[frags.text]) & _POSITION_MASK


def _extract_fragments(
    segments: DataFrame, window_size: int, anchor_width: int
) -> DataFrame:
    """Split text segments into fragments, only around ``positions`` if that column is present."""

    def split_into_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fragmenter = AnchorFragmenter(window_size, anchor_width)
        for batch in batches:
            for rows in (
                batch[part] for part in text_slices(batch["bytes"], SLICE_BYTES)
            ):
                data, offsets = byte_view(rows["bytes"])
                for frags in fragmenter.fragments(data, offsets):
                    if "positions" in rows.schema.names:
                        frags = frags.take(
                            _is_position_listed(frags, offsets, rows["positions"])
                        )
                    if len(frags.text):
                        yield _build_fragment_rows(rows, data, offsets, frags)

    fields = "start long, end long, anchor long, lead int, bytes binary"
    return segments.mapInArrow(
        split_into_fragments, f"key {_key_type(segments)}, {fields}"
    )


def _is_position_listed(
    frags: Fragments, offsets: np.ndarray, positions: pa.ListArray
) -> np.ndarray:
    stride = _POSITION_MASK + 1
    listed_keys = (
        repeat_indices(list_lengths(positions)) * stride
        + positions.flatten().to_numpy()
    )
    is_listed = pc.is_in(
        frags.text * stride + _anchor_positions(frags, offsets), pa.array(listed_keys)
    )
    return is_listed.to_numpy(zero_copy_only=False)


def _build_fragment_rows(
    segments: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, frags: Fragments
) -> pa.RecordBatch:
    """Return one row per fragment, where ``lead`` is the number of bytes before the anchor.

    Periodic text yields one fragment per period. Each run of fragments that equal and overlap or
    adjoin their predecessor collapses into one row with null ``bytes``, marking a known duplicate.
    """
    contents = substrings(data, frags.start, frags.end - frags.start)
    is_duplicate = np.zeros(len(contents), bool)
    is_duplicate[1:] = pc.equal(contents[1:], contents[:-1]).to_numpy(
        zero_copy_only=False
    )
    is_duplicate[1:] &= (frags.text[1:] == frags.text[:-1]) & (
        frags.start[1:] <= frags.end[:-1]
    )
    run_bounds = run_offsets(np.where(is_duplicate, -1, np.arange(len(is_duplicate))))
    first_idx = run_bounds[:-1]
    last_idx = run_bounds[1:] - 1
    text_idx = frags.text[first_idx]
    shift = segments["start"].to_numpy()[text_idx] - offsets[text_idx]
    return pa.record_batch(
        {
            "key": segments["key"].take(text_idx),
            "start": frags.start[first_idx] + shift,
            "end": frags.end[last_idx] + shift,
            "anchor": frags.anchor[first_idx],
            "lead": (frags.anchor_start - frags.start)[first_idx].astype(np.int32),
            "bytes": contents.take(
                pa.array(first_idx, mask=is_duplicate[first_idx])
            ).cast(pa.binary()),
        }
    )


def _sort_and_compare(fragments: DataFrame, window_size: int) -> DataFrame:
    """Return the spans of windows that also occur in an earlier fragment with the same anchor."""

    def sort_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorter = SuffixSorter()
        for batch in _rebatch_by_anchor(batches):
            yield _find_duplicate_windows(batch, window_size, sorter)

    corpus_order = (F.asc_nulls_last("key.id"), "key.tag", F.expr("start + lead"))
    return (
        fragments.drop("end")
        .repartition("anchor")
        .sortWithinPartitions("anchor", *corpus_order)
        .mapInArrow(sort_suffixes, f"key {_key_type(fragments)}, start long, end long")
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign the boundaries of sorted batches so that no anchor group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(rows["anchor"].to_numpy())[-2]
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from pending


def _find_duplicate_windows(
    fragments: pa.RecordBatch, window_size: int, sorter: SuffixSorter
) -> pa.RecordBatch:
    """Find duplicate windows in fragments sorted by anchor and then by corpus order."""
    data, offsets = byte_view(fragments["bytes"])
    groups = fragments["anchor"].to_numpy()
    leads = fragments["lead"].to_numpy()
    anchor_starts = offsets[:-1] + leads
    forward = sorter.sort(data, anchor_starts, offsets[1:], groups)
    backward = sorter.sort(
        data[::-1], len(data) - anchor_starts, len(data) - offsets[:-1], groups
    )

    # Fully duplicate rows share a location rank, so neither counts as the later occurrence.
    tags = fragments["key"].field("tag").to_numpy()
    starts = fragments["start"].to_numpy()
    ranks = lengths_to_offsets((np.diff(tags) != 0) | (np.diff(starts + leads) != 0))
    window_counts = np.diff(offsets) - window_size + 1
    is_duplicate = np.zeros((len(fragments), window_counts.max()), bool)
    for lead in range(leads.max() + 1):
        candidates = np.flatnonzero((lead <= leads) & (leads - lead < window_counts))
        class_ids = backward.classes(lead) * (len(fragments) + 1) + forward.classes(
            window_size - lead
        )
        _, first_idx, inverse = np.unique(
            class_ids[candidates], return_index=True, return_inverse=True
        )
        duplicate_idx = candidates[
            ranks[candidates] > ranks[candidates[first_idx[inverse]]]
        ]
        is_duplicate[duplicate_idx, leads[duplicate_idx] - lead] = True

    fragment_idx, bounds = np.nonzero(
        np.diff(is_duplicate, prepend=False, append=False)
    )
    bounds = bounds + starts[fragment_idx]
    keys = fragments["key"].take(fragment_idx[::2])
    return pa.record_batch(
        {"key": keys, "start": bounds[::2], "end": bounds[1::2] + window_size - 1}
    )


def _cut_out(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Merge each text's overlapping or adjacent spans, and return them with the remaining bytes."""
    data, offsets = byte_view(texts)
    text_idx = repeat_indices(list_lengths(spans))
    # A gap between the texts keeps their spans from merging.
    shift = offsets[text_idx] + text_idx
    starts, ends = (
        np.sort(field.to_numpy() + shift) for field in spans.flatten().flatten()
    )
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    starts = (starts - shift)[gaps[:-1]]
    ends = (ends - shift)[gaps[1:]]
    text_idx = text_idx[gaps[:-1]]

    bounds = (np.column_stack([starts, ends]) + offsets[text_idx, None]).ravel()
    lengths = np.diff(bounds, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    span_offsets = text_idx.searchsorted(np.arange(len(offsets)))
    kept = binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    removed = list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
    )
    return pa.StructArray.from_arrays(
        [removed, kept.cast(pa.binary())], ["removed", "kept"]
    )


def _key_type(df: DataFrame) -> str:
    return df.schema["key"].dataType.simpleString()
