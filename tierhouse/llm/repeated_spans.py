"""Exact substring deduplication: remove every window of bytes that also occurs earlier in the corpus.

A suffix array of the whole corpus would not fit in one task. The corpus is therefore partitioned into *shards* of
bounded size, such that identical windows always land in the same shard, and a suffix array is built per shard.

1. Shuffle only the anchors of the windows. A window with a unique anchor cannot be a duplicate and is filtered out.
2. Assign the remaining windows to a shard keyed by one of the locations of their anchor. Copies of a passage resolve
   to the same location, so they are shuffled as long *chunks* of text with little overlap.
3. In a shard's suffix array, identical windows are adjacent and share a long common prefix. Mark all but the first
   occurrence as duplicates.

A frequent anchor could skew its shard, so it gets a dedicated one, and identical chunks are deduplicated first. If the
shard is still too large, its chunks are resharded by longer anchors, and finally by whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.anchors import compute_anchor_runs
from tierhouse.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from tierhouse.llm.suffix_array import permuted_lcp_array, suffix_array
from tierhouse.llm.tables import deduplicate_by_id
from tierhouse.llm.tasks import (
    BATCH_BYTES,
    SLICE_SIZE,
    Batches,
    map_batches,
    slice_batches,
)
from tierhouse.operators.joins import with_group_aggregates
from tierhouse.runtime.lineage import intermediate_tables, materialize

SHARD_BYTES = 1 << 20
# An anchor is frequent if its count exceeds the per-batch or the corpus-wide threshold.
_FREQUENT_IN_BATCH, _FREQUENT = 32, 256
# Shards of frequent anchors are capped in size so that at least this many fit in one sort batch.
_HOT_SHARDS_PER_BATCH = 16
# A location is a block of 2 ** 12 bytes in a document, which limits its shard to about _FREQUENT such blocks.
_POSITION_BITS = 12
# A run of consecutive windows, beginning at byte offset ``start``.
_RUN_COLUMNS = ("doc_id", "start", "windows")
_CHUNKS_SCHEMA = "doc_id bigint, start int, windows int, shard bigint, frequent boolean, piece binary"


def _find_candidate_runs(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the window runs with a repeated anchor, each with its ``shard`` and a ``frequent`` anchor flag."""

    def compute_anchors(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", 2 * BATCH_BYTES):
            runs = compute_anchor_runs(
                batch["doc_id"], batch["text"], length, anchor_length
            )
            anchors, counts = runs["anchor"].combine_chunks().value_counts().flatten()
            hot_anchors = anchors.filter(pc.greater(counts, _FREQUENT_IN_BATCH))
            yield from runs.append_column(
                "frequent", pc.is_in(runs["anchor"], hot_anchors)
            ).to_batches(1 << 16)
            # Hot runs are salted by doc_id, so a marker row with null windows flags the anchor for its unsalted runs.
            markers = [
                hot_anchors,
                *(pa.nulls(len(hot_anchors), runs[name].type) for name in _RUN_COLUMNS),
            ]
            yield pa.record_batch(
                [*markers, np.ones(len(hot_anchors), bool)],
                [*runs.column_names, "frequent"],
            )

    anchored = map_batches(
        texts,
        compute_anchors,
        "anchor bigint, doc_id bigint, start int, windows int, frequent boolean",
    )
    anchor_window = Window.partitionBy("anchor", "apart")
    with_stats = anchored.withColumn(
        "apart", F.when(F.col("frequent"), F.col("doc_id"))
    ).select(
        "anchor",
        *_RUN_COLUMNS,
        F.count("*").over(anchor_window).alias("occurrences"),
        F.max("frequent").over(anchor_window).alias("told"),
        F.min(F.xxhash64("doc_id", F.shiftright("start", _POSITION_BITS)))
        .over(anchor_window)
        .alias("place"),
    )
    is_frequent = F.col("told") | (F.col("occurrences") > _FREQUENT)
    shard = F.when(is_frequent, F.col("anchor")).otherwise(F.col("place"))
    candidates = with_stats.filter(
        F.col("windows").isNotNull() & (is_frequent | (F.col("occurrences") > 1))
    )
    return candidates.select(
        *_RUN_COLUMNS, shard.alias("shard"), is_frequent.alias("frequent")
    )


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's runs into a sorted ``runs`` array, whose length is bounded by the document's size."""
    return runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*runs.columns[1:]))).alias("runs")
    )


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent row indices, followed by one array per field."""
    row = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return [
        row,
        *(field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()),
    ]


def _slice_bytes(
    texts: pa.Array, row: np.ndarray, start: np.ndarray, size: np.ndarray
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    content = data.tobytes()
    begins = offsets[row] + start
    bounds = zip(begins.tolist(), (begins + size).tolist(), strict=True)
    return pa.array([content[begin:end] for begin, end in bounds], pa.binary())


def _extract_chunks(texts: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    """Add each run's bytes as ``piece``, merging adjacent runs in the same shard unless they are frequent."""

    def extract(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            row, start, windows, shard, is_frequent = _flatten_struct_lists(
                batch["runs"]
            )
            first, last = run_bounds(
                run_start_mask(row, shard, start - lengths_to_offsets(windows)[:-1])
                | is_frequent
            )
            row, start, windows = (
                row[first],
                start[first],
                start[last] + windows[last] - start[first],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": start,
                    "windows": windows,
                    "shard": shard[first],
                    "frequent": is_frequent[first],
                    "piece": _slice_bytes(
                        batch["text"], row, start, windows + length - 1
                    ),
                }
            )

    return map_batches(
        texts.join(materialize(_group_runs_by_document(candidates)), "doc_id"),
        extract,
        _CHUNKS_SCHEMA,
    )


def _reshard_chunks(chunks: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Split chunks into shorter ones that cover the same windows, sharded by a longer anchor."""

    def split_chunks(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "piece", SLICE_SIZE // 8):
            runs = compute_anchor_runs(
                pa.array(np.arange(len(batch))), batch["piece"], length, anchor_length
            )
            anchor, row, start, windows = (column.to_numpy() for column in runs.columns)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": batch["start"].to_numpy()[row] + start,
                    "windows": windows,
                    "shard": anchor,
                    "frequent": batch["frequent"].take(row),
                    "piece": _slice_bytes(
                        batch["piece"], row, start, windows + length - 1
                    ),
                }
            )

    return map_batches(chunks, split_chunks, _CHUNKS_SCHEMA)


def _split_unique_and_duplicates(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized chunks into first occurrences, with their shard's ``size``, and the runs of duplicates.

    A chunk that is alone in its shard after deduplication has nothing left to match and is dropped.
    """
    position = F.struct("doc_id", "start")
    hashed = chunks.withColumn("content", F.unhex(F.sha2("piece", 256)))
    marked = with_group_aggregates(hashed, "content", earliest=F.min(position))
    marked = marked.withColumn(
        "piece", F.when(position == F.col("earliest"), F.col("piece"))
    )
    marked = materialize(marked.select(chunks.columns))
    unique = with_group_aggregates(
        marked.dropna(), "shard", size=F.sum(F.length("piece"))
    )
    return materialize(unique.filter(F.col("size") > F.length("piece"))), marked.filter(
        F.isnull("piece")
    ).select(*_RUN_COLUMNS)


def _batch_by_shard(batches: Batches, target_bytes: int) -> Iterator[pa.Table]:
    """Group chunks sorted by shard into tables of about ``target_bytes``, never splitting a shard."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, "piece", max(1, target_bytes // 4)):
        if buffered_bytes >= target_bytes:
            shard_end = np.searchsorted(
                batch["shard"].to_numpy(), buffer[-1]["shard"][-1].as_py(), "right"
            )
            if shard_end < len(batch):
                yield pa.Table.from_batches([*buffer, batch[:shard_end]])
                buffer = []
                buffered_bytes = 0
                batch = batch[shard_end:]
        buffer.append(batch)
        buffered_bytes += batch["piece"].nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_repeats_in_chunks(chunks: pa.Table, length: int) -> pa.RecordBatch:
    """Return the runs of windows that duplicate an earlier window in ``chunks``."""
    chunks = chunks.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = flatten_bytes(chunks["piece"])
    doc_id, start, windows = (chunks[name].to_numpy() for name in _RUN_COLUMNS)
    is_candidate = np.zeros(len(data), bool)
    is_candidate[concat_ranges(offsets[:-1], windows)] = True

    suffixes = suffix_array(data)
    group_ids = np.cumsum(permuted_lcp_array(data, suffixes)[suffixes] < length)
    suffixes, group_ids = (
        suffixes[is_candidate[suffixes]],
        group_ids[is_candidate[suffixes]],
    )
    is_candidate[
        np.minimum.reduceat(suffixes, np.flatnonzero(run_start_mask(group_ids)))
    ] = False

    repeats = np.flatnonzero(is_candidate)
    row = np.searchsorted(offsets, repeats, "right") - 1
    first, last = run_bounds(run_start_mask(row, repeats - np.arange(len(repeats))))
    row, run_starts = row[first], repeats[first]
    columns = [
        doc_id[row],
        (start[row] + run_starts - offsets[row]).astype(np.int32),
        np.int32(last - first + 1),
    ]
    return pa.record_batch(columns, list(_RUN_COLUMNS))


def _find_repeated_runs(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the runs of all windows that also occur earlier in the corpus."""
    chunks = materialize(
        _extract_chunks(
            texts, _find_candidate_runs(texts, length, max(1, length // 3)), length
        )
    )
    chunk_dfs = [chunks.filter(~F.col("frequent"))]
    hot_chunks = chunks.filter("frequent")
    duplicate_dfs = []
    for next_anchor_length in (length - length // 10, length, None):
        unique, duplicates = _split_unique_and_duplicates(hot_chunks)
        # Once anchors span whole windows, the chunks in a shard differ only in how often they repeat that window.
        is_oversized = F.lit(next_anchor_length is not None) & (
            F.col("size") > shard_bytes // _HOT_SHARDS_PER_BATCH
        )
        chunk_dfs.append(unique.filter(~is_oversized).drop("size"))
        duplicate_dfs.append(duplicates)
        if unique.filter(is_oversized).isEmpty():
            break
        hot_chunks = materialize(
            _reshard_chunks(unique.filter(is_oversized), length, next_anchor_length)
        )

    def find_repeats(batches: Batches) -> Batches:
        return (
            _find_repeats_in_chunks(shards, length)
            for shards in _batch_by_shard(batches, shard_bytes)
        )

    sharded = (
        reduce(DataFrame.union, chunk_dfs)
        .drop("frequent")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return reduce(
        DataFrame.union,
        duplicate_dfs,
        map_batches(sharded, find_repeats, "doc_id bigint, start int, windows int"),
    )


def remove_repeated_spans(
    documents: DataFrame,
    length: int = 100,
    *,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier in the input.

    Occurrences are ordered by document id, then by start offset. They may overlap, but never cross document
    boundaries. Returns one row per document: doc_id, n_bytes, ``removed`` (the maximal spans, as UTF-8 byte offsets
    ``start`` and ``stop``) and ``kept`` (the remaining bytes, which may begin or end mid-character).

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are dropped, duplicate ids
    resolve to the row with the greatest text, and other columns are ignored. Empty input produces empty output.
    ``shard_bytes`` is the approximate amount of data a task sorts at once and does not affect the result.
    """
    if length < 1:
        raise ValueError("A repeated string has at least one byte")
    texts = deduplicate_by_id(
        documents, doc_id=F.col(key), text=F.col(text).cast("binary")
    )
    with intermediate_tables() as keep:
        repeats = keep(
            _group_runs_by_document(_find_repeated_runs(texts, length, shard_bytes))
        )

    def remove_spans(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            data, offsets = flatten_bytes(batch["text"])
            row, start, windows = _flatten_struct_lists(batch["runs"])
            stop = start + windows + length - 1
            first, last = run_bounds(run_start_mask(row) | (start > np.roll(stop, 1)))
            row = row[first]
            start = start[first]
            stop = stop[last]
            span_offsets = np.searchsorted(row, np.arange(len(offsets)))

            keep_mask = np.ones(len(data), bool)
            keep_mask[concat_ranges(offsets[row] + start, stop - start)] = False
            kept_bytes = binary_array(
                data[keep_mask],
                offsets - lengths_to_offsets(stop - start)[span_offsets],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "removed": list_array(
                        pa.StructArray.from_arrays([start, stop], ["start", "stop"]),
                        span_offsets,
                    ),
                    "kept": kept_bytes.cast(pa.binary()),
                }
            )

    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, stop: int>>, kept binary"
    return map_batches(texts.join(repeats, "doc_id", "left"), remove_spans, schema)
