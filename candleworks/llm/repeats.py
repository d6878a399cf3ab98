"""Suffix-array deduplication: remove every byte covered by a long substring that also starts earlier in the corpus.

A window is the first `min_bytes` of a suffix. The suffix array is built in buckets distributed across Spark tasks:

1. Windows are bucketed by their seed (minimizer), the substring with the smallest hash, so equal windows share a
   bucket. Adjacent windows usually share a seed and are shuffled as a single run.
2. Runs with a unique seed need no sorting and are dropped. The text segment covered by each other run is extracted.
3. `suffix_sort` sorts each bucket's suffixes. A window equal to its predecessor is a duplicate.

Hashes are only used for partitioning; windows are compared by their bytes, so the result is exact. A skewed bucket
(e.g. from a line found in a third of all documents) is split by the text around its seed, and identical segments are
deduplicated within each batch before the shuffle.

Texts are processed as UTF-8 bytes, with null treated as empty. Texts shorter than a window are unchanged, and long
texts are not truncated. Corpus order is by `doc_id`, then by start offset. Null ids sort last, and ties between ids are
broken by a hash of the text. Rows with the same id and text count as one document rather than as duplicates, and each
receives that document's result. Empty input returns no rows. Other columns are ignored regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.llm.expressions import gaps_between, null_as_empty, union_of_spans
from candleworks.llm.packed import (
    CHUNK_BYTES,
    PackedTexts,
    SubstringHasher,
    changes,
    chunk_slices,
    expand_counts,
    rebatch_by_key,
)
from candleworks.llm.suffix_sort import sort_suffixes
from candleworks.operators.keyed import broadcast_if_small, join_lookup
from candleworks.scratch import materialize
from candleworks.session import changed_settings

SEGMENT_BATCH_SIZE = 2**16
SUFFIX_BATCH_SIZE = 2**15
SKEW_SAMPLING_FACTOR = 32

_ORDER_COLUMNS = ["place", "variant"]
_RUNS_SCHEMA = "place bigint, variant bigint, seed bigint, run bigint"
_SPANS_SCHEMA = "place bigint, variant bigint, start bigint, end bigint"


@dataclass(frozen=True)
class _WindowConfig:
    """Window length, with the derived number of possible seed offsets (`reach`) and seed length."""

    length: int

    @property
    def reach(self) -> int:
        return min(max(self.length * 16 // 25, 1), 255)

    @property
    def seed_length(self) -> int:
        return self.length - self.reach + 1


def remove_repeats(
    documents: DataFrame, min_bytes: int = 100, max_bucket_size: int = 2**16
) -> DataFrame:
    """Remove duplicate substrings of at least `min_bytes` bytes.

    Returns, for each row, `doc_id`, `n_bytes`, the maximal `removed` byte spans, the `kept` bytes and their decoded
    `text`. A span may begin or end inside a multi-byte character; `text` omits such partial characters. Buckets with
    more than `max_bucket_size` suffixes are split, which does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    windows = _WindowConfig(min_bytes)
    texts = _with_corpus_order(documents)
    # Clean up the seed shuffle files: they are as large as the corpus and unused once the shared runs are materialized.
    with changed_settings(
        documents.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        shared_runs = materialize(_find_shared_runs(texts, windows, max_bucket_size))

    segments = texts.join(shared_runs, _ORDER_COLUMNS).mapInArrow(
        partial(_extract_segments, windows=windows),
        f"{_SPANS_SCHEMA}, lead bigint, core bigint, core_length bigint, piece binary",
    )
    bucket_expr = "if(piece IS NULL, xxhash64(place, variant), xxhash64(substring(piece, core + 1, core_length)))"
    bucketed = (
        segments.withColumn("bucket", F.expr(bucket_expr))
        .drop("core", "core_length")
        .repartition("bucket")
    )
    spans = bucketed.sortWithinPartitions(
        "bucket", *_ORDER_COLUMNS, "start"
    ).mapInArrow(partial(_find_repeated_spans, windows=windows), _SPANS_SCHEMA)
    removed_spans = spans.groupBy(*_ORDER_COLUMNS).agg(
        union_of_spans("start", "end").alias("removed")
    )

    annotated = join_lookup(texts, removed_spans, _ORDER_COLUMNS).withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    annotated = annotated.withColumn(
        "parts", _extract_retained_parts(F.col("bytes"), F.col("removed"))
    )
    return annotated.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "removed",
        F.array_join("parts", "").cast("binary").alias("kept"),
        F.array_join(F.transform("parts", _trim_partial_characters), "").alias("text"),
    )


def _extract_retained_parts(data: Column, removed_spans: Column) -> Column:
    gaps = gaps_between(removed_spans, F.length(data))
    return F.transform(
        gaps,
        lambda gap: F.substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        ),
    )


def _trim_partial_characters(part: Column) -> Column:
    return F.when(F.is_valid_utf8(part), part).otherwise(
        F.btrim(F.make_valid_utf8(part), F.lit("�"))
    )


def _with_corpus_order(documents: DataFrame) -> DataFrame:
    """Add the sort keys `place` and `variant`. For unique ids `variant` is 0, which avoids shuffle overhead."""
    texts = documents.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("place"),
        null_as_empty("text").cast("binary").alias("bytes"),
    )
    duplicate_ids = broadcast_if_small(
        texts.groupBy("place").count().where("count > 1")
    )
    variant = F.when(F.isnull("count"), 0).otherwise(F.xxhash64("bytes"))
    return texts.join(duplicate_ids, "place", "left").select(
        "doc_id", "place", variant.alias("variant"), "bytes"
    )


def _find_shared_runs(
    texts: DataFrame, windows: _WindowConfig, max_bucket_size: int
) -> DataFrame:
    """Collect each document's `runs` whose seed occurs more than once.

    The low byte of each run stores its stride, the maximum number of windows per segment.
    """

    def compute_runs(df: DataFrame) -> DataFrame:
        return df.mapInArrow(partial(_seed_runs, windows=windows), _RUNS_SCHEMA)

    # Sample to detect skew. As in a range partitioner, the sample only affects load balancing.
    sample_counts = (
        compute_runs(
            texts.where(F.xxhash64(*_ORDER_COLUMNS) % SKEW_SAMPLING_FACTOR == 0)
        )
        .groupBy("seed")
        .count()
    )
    stride = F.ceil(max_bucket_size / (SKEW_SAMPLING_FACTOR * F.col("count"))).alias(
        "stride"
    )
    skewed_seeds = broadcast_if_small(
        sample_counts.select("seed", stride).where(F.col("stride") < windows.reach)
    )

    runs = compute_runs(texts).join(skewed_seeds, "seed", "left")
    salted_seed = F.when(F.isnull("stride"), F.col("seed")).otherwise(
        F.xxhash64(*_ORDER_COLUMNS, "run")
    )
    runs = runs.select(
        *_ORDER_COLUMNS,
        salted_seed.alias("seed"),
        F.expr(f"run + coalesce(stride, {windows.reach}) AS run"),
    )
    runs = runs.withColumn("occurrences", F.count("*").over(Window.partitionBy("seed")))
    shared_runs = runs.where(f"occurrences > 1 OR run % 256 < {windows.reach}")
    return shared_runs.groupBy(*_ORDER_COLUMNS).agg(F.collect_set("run").alias("runs"))


def _seed_runs(
    batches: Iterator[pa.RecordBatch], windows: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each run's `seed` hash, with its start, relative seed offset and window count bit-packed into `run`."""
    for batch in batches:
        texts = PackedTexts.of(batch["bytes"])
        boundaries = np.sort(np.r_[texts.offsets, texts.offsets - windows.length + 1])
        for chunk_start in range(0, len(texts.data) - windows.length + 1, CHUNK_BYTES):
            chunk = texts.data[
                chunk_start : chunk_start + CHUNK_BYTES + windows.length - 1
            ]
            hashes = SubstringHasher(chunk)(
                slice(None, -windows.seed_length), slice(windows.seed_length, None)
            )
            seed_idx = _sliding_argmin(hashes, windows.reach)
            is_run_start = changes(seed_idx)
            is_run_start[
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, [chunk_start, chunk_start + len(seed_idx)]
                        )
                    )
                ]
                - chunk_start
            ] = True
            starts = np.flatnonzero(is_run_start)
            counts, text_idx = np.diff(starts, append=len(seed_idx)), texts.owners(
                chunk_start + starts
            )
            in_bounds = (
                chunk_start + starts + windows.length <= texts.offsets[text_idx + 1]
            )
            starts, counts, text_idx = (
                starts[in_bounds],
                counts[in_bounds],
                text_idx[in_bounds],
            )
            runs = (
                (chunk_start + starts - texts.offsets[text_idx]) << 24
                | (seed_idx[starts] - starts) << 16
                | counts << 8
            )
            keys = {name: batch[name].take(text_idx) for name in _ORDER_COLUMNS}
            yield pa.record_batch(
                {**keys, "seed": hashes[seed_idx[starts]].view(np.int64), "run": runs}
            )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, comparing only the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _extract_segments(
    batches: Iterator[pa.RecordBatch], windows: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the segments to sort, each with the `core` its windows share. A null `piece` marks a known duplicate."""
    for batch in batches:
        run_counts = batch["runs"].value_lengths().to_numpy()
        for row_slice in chunk_slices(run_counts, SEGMENT_BATCH_SIZE):
            chunk = batch[row_slice]
            texts = PackedTexts.of(chunk["bytes"])
            runs = chunk["runs"].flatten().to_numpy()
            text_idx, _ = expand_counts(run_counts[row_slice])
            segments = pd.DataFrame(
                {name: chunk[name].to_numpy()[text_idx] for name in _ORDER_COLUMNS}
            ).assign(
                origin=texts.offsets[text_idx],
                start=runs >> 24,
                end=(runs >> 24) + (runs >> 8 & 255) + windows.length - 1,
                lead=runs >> 16 & 255,
                stride=runs & 255,
            )
            sliding_view = sliding_window_view(
                np.pad(texts.data, (0, windows.reach)), windows.length + windows.reach
            )
            segments, _, duplicates = _deduplicate_segments(segments, sliding_view)
            segments, content, split_duplicates = _deduplicate_segments(
                _split_by_stride(segments, windows), sliding_view
            )
            yield _build_segment_batch(segments, content, windows)
            duplicates = pd.concat([duplicates, split_duplicates])
            yield _build_segment_batch(
                duplicates, pa.nulls(len(duplicates), pa.binary()), windows
            )


def _deduplicate_segments(
    segments: pd.DataFrame, sliding_view: np.ndarray
) -> tuple[pd.DataFrame, pa.Array, pd.DataFrame]:
    """Deduplicate segments by content, returning the first occurrences, their bytes and the duplicates."""
    segments = segments.iloc[
        np.lexsort([segments.end, segments.start, segments.variant, segments.place])
    ]
    segments = segments[
        np.any(
            [
                changes(segments[name].to_numpy())
                for name in (*_ORDER_COLUMNS, "start", "end")
            ],
            axis=0,
        )
    ]
    lengths = (segments.end - segments.start).to_numpy()
    data = sliding_view[segments.origin + segments.start][
        np.arange(sliding_view.shape[1]) < lengths[:, None]
    ]
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    content = pa.Array.from_buffers(
        pa.binary(), len(segments), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    encoded = content.dictionary_encode()
    is_first = changes(np.maximum.accumulate(encoded.indices.to_numpy()))
    return segments[is_first], encoded.dictionary, segments[~is_first]


def _split_by_stride(segments: pd.DataFrame, windows: _WindowConfig) -> pd.DataFrame:
    """Split segments wherever the seed's offset in the window crosses a multiple of the stride."""
    last_lead = segments.lead - (segments.end - segments.start - windows.length)
    segment_idx, split_idx = expand_counts(
        (segments.lead // segments.stride - last_lead // segments.stride + 1).to_numpy()
    )
    splits = segments.iloc[segment_idx].reset_index(drop=True)
    min_lead = (splits.lead // splits.stride - split_idx) * splits.stride
    seed_start = splits.start + splits.lead
    lead = np.minimum(splits.lead, min_lead + splits.stride - 1)
    end = np.minimum(splits.end, seed_start - min_lead + windows.length)
    return splits.assign(start=seed_start - lead, end=end, lead=lead)


def _build_segment_batch(
    segments: pd.DataFrame, content: pa.Array, windows: _WindowConfig
) -> pa.RecordBatch:
    """Build a record batch of segments with the offset and length of each core, the substring used as the bucket key.

    The core is the seed plus the context covered by every window whose seed offset is in the same stride interval.
    """
    left_context = segments.lead // segments.stride * segments.stride
    right_context = np.maximum(windows.reach - left_context - segments.stride, 0)
    rows = segments[[*_ORDER_COLUMNS, "start", "end", "lead"]].assign(
        core=segments.lead - left_context,
        core_length=left_context + windows.seed_length + right_context,
    )
    return pa.record_batch(
        {**{name: rows[name].to_numpy() for name in rows}, "piece": content}
    )


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], windows: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        yield batch.filter(batch["piece"].is_null()).select(
            [*_ORDER_COLUMNS, "start", "end"]
        )
        segments = batch.filter(batch["piece"].is_valid())
        bounds = np.r_[
            np.flatnonzero(changes(segments["bucket"].to_numpy())), len(segments)
        ]
        for bucket_slice in chunk_slices(
            np.diff(bounds) * (windows.reach + 1) // 2, SUFFIX_BATCH_SIZE
        ):
            yield _find_repeats_in_buckets(
                segments[bounds[bucket_slice.start] : bounds[bucket_slice.stop]],
                windows,
            )


def _find_repeats_in_buckets(
    segments: pa.RecordBatch, windows: _WindowConfig
) -> pa.RecordBatch:
    """Return the spans of duplicate windows. `segments` must contain complete buckets, each in corpus order."""
    texts = PackedTexts.of(segments["piece"])
    segment_idx, window_idx = expand_counts(np.diff(texts.offsets) - windows.length + 1)
    # Equal windows have the same seed offset, so each bucket can be subdivided by it.
    buckets = (
        np.cumsum(changes(segments["bucket"].to_numpy())) * 256
        + segments["lead"].to_numpy()
    )[segment_idx] - window_idx
    suffixes = np.argsort(buckets, kind="stable")
    starts = (texts.offsets[segment_idx] + window_idx)[suffixes]
    order, same_as_previous = sort_suffixes(
        texts.data, starts, buckets[suffixes], windows.length
    )

    # Duplicate input rows emit the same window (same document and offset) twice, which must not count as a repeat.
    segment_idx, starts = segment_idx[suffixes[order]], starts[order]
    shifts = segments["start"].to_numpy() - texts.offsets[:-1]
    doc_idx = np.cumsum(
        changes(segments["place"].to_numpy()) | changes(segments["variant"].to_numpy())
    )
    is_duplicate = np.zeros(len(texts.data), bool)
    is_duplicate[starts] = same_as_previous & (
        changes(doc_idx[segment_idx]) | changes(starts + shifts[segment_idx])
    )

    run_starts, run_ends = texts.runs(is_duplicate)
    segment_idx = texts.owners(run_starts)
    spans = {
        "start": run_starts + shifts[segment_idx],
        "end": run_ends + shifts[segment_idx] + windows.length - 1,
    }
    return pa.record_batch(
        {name: segments[name].take(segment_idx) for name in _ORDER_COLUMNS} | spans
    )
