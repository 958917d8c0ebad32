"""Exact substring deduplication across a corpus, using a compacted De Bruijn graph.

Each window of consecutive words is an edge in the graph, and a repeated span is a path of repeated edges.

1. Identical windows have the same minimizer (Roberts et al., Bioinformatics 2004), and about a dozen adjacent
   windows share one. Counting minimizers filters out the bulk of the text, which provably doesn't repeat.
2. The remaining candidate chunks are split into edges, and the edges are counted.
3. Joining each repeated edge to its predecessor identifies non-branching sections of the graph, which are
   compacted into paths.
4. Each occurrence of a path's first edge marks an occurrence of the whole path. The words at these source positions
   are reread and compared by digest, so 64-bit edge hash collisions can't cause false removals.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    last,
    lit,
    monotonically_increasing_id,
    nullif,
    sha2,
    shiftleft,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tunelake import workspace
from tunelake.llm.arrays import (
    expand_segments,
    counts_to_offsets,
    pack_bytes,
    pack_lists,
    pack_struct,
    run_starts,
    segment_sums,
)
from tunelake.llm.frames import (
    arrow_batch_column,
    map_text_batches,
    scratch_steps,
    with_lookup,
)
from tunelake.llm.words import WordBatch, sequence_hashes

WINDOW = 35
_DIGEST_BYTES = 16
# A source position (``place``) bit-packs a chunk's partition id, its row index, and a window's offset in the chunk.
_OFFSET_BITS = 12
_ROW_BITS = 28
_WINDOWS_PER_CHUNK = 1 << _OFFSET_BITS
_NO_EDGE = 0
_UNBOUNDED_LENGTH = (1 << 31) - 1
_RUN_SCHEMA = "content binary, start int, stop int, minimizer long, recurs boolean"
_EDGE_SCHEMA = "edge long, previous long, place long"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, stop: int>>"


def drop_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in ``docs``.

    All occurrences are removed, including repeats within a document. Duplicates are detected on the original input.
    Adds ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word indices, ``stop`` exclusive). Words are
    removed with their trailing whitespace; the rest of the text is unchanged.

    Texts shorter than a window are unchanged, and null text stays null with a word count of zero. Ids are ignored,
    so duplicate rows count as repeats. Identical texts are searched only once.
    """
    if window < 1:
        raise ValueError("window must be 1 or more.")
    content_hash = unhex(
        substring(sha2(coalesce("text", lit("")), 256), 1, 2 * _DIGEST_BYTES)
    )
    texts = docs.select(content_hash.alias("content"), "text")
    with scratch_steps(docs.sparkSession) as materialize:
        runs = materialize(
            map_text_batches(
                texts, partial(_minimizer_runs, window=window), _RUN_SCHEMA
            )
        )
        duplicate_texts = (
            runs.filter("start = 0").groupBy("content").count().filter(col("count") > 1)
        )
        chunks = materialize(_find_candidate_chunks(texts, runs, window, materialize))
        edges = map_text_batches(
            chunks.select("piece", "text"),
            partial(_build_edges, window=window),
            _EDGE_SCHEMA,
        )
        paths = materialize(_compact_paths(edges, materialize))
        spans = _verify_spans(edges.join(paths, "edge"), chunks, window, materialize)
        spans = spans.union(
            duplicate_texts.select("content", lit(0), lit(_UNBOUNDED_LENGTH))
        )
        spans = workspace.materialize(spans.groupBy("content").agg(_collect_spans()))

    def apply_removals(spans_to_remove: Column) -> Column:
        return arrow_batch_column(
            _remove_spans, _RESULT_SCHEMA, col("text").cast("binary"), spans_to_remove
        )

    return with_lookup(docs, content_hash, spans, apply_removals)


def _collect_spans() -> Column:
    return collect_set(struct("start", "stop")).alias("spans")


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into arrays of row indices, starts and stops."""
    rows, _ = expand_segments(pc.list_value_length(spans).fill_null(0).to_numpy())
    return rows, *(
        field.to_numpy().astype(np.int64) for field in spans.flatten().flatten()
    )


def _merge_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten spans with :func:`_flatten_spans`, then sort them and merge adjacent or overlapping ones."""
    rows, starts, stops = _flatten_spans(spans)
    starts = np.sort(rows << 32 | starts)
    stops = np.sort(rows << 32 | stops)
    is_new_span = np.ones(len(rows), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    return (
        rows[is_new_span],
        starts[is_new_span] & _UNBOUNDED_LENGTH,
        stops[np.roll(is_new_span, -1)] & _UNBOUNDED_LENGTH,
    )


def _enumerate_windows(
    words: WordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's row index, its position in the text, and the batch-wide index of its first word."""
    rows, positions = expand_segments(np.maximum(words.counts - window + 1, 0))
    return rows, positions, words.offsets[rows] + positions


def _minimizer_runs(texts: pa.RecordBatch, window: int) -> dict:
    """Find runs of consecutive windows with the same minimizer (minimum n-gram hash).

    ``recurs`` flags runs in which the minimizer occurs more than once.
    """
    words = WordBatch(texts["text"])
    ngram_size = max(window // 3, 1)
    rolling_min = ngram_hashes = sequence_hashes(
        words.vocabulary().hashes(), ngram_size
    )
    width = 1
    while step := min(width, window - ngram_size + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    rows, positions, window_starts = _enumerate_windows(words, window)
    minimizers = rolling_min[window_starts]
    starts = run_starts(rows, minimizers)
    # If the n-gram that just left the window equals the current minimizer, it must occur again inside the window.
    minimizer_recurs = ngram_hashes[window_starts - 1] == minimizers
    minimizer_recurs[starts] = False
    return {
        "content": texts["content"].take(rows[starts]),
        "start": positions[starts].astype(np.int32),
        "stop": (positions[starts] + np.diff(starts, append=len(rows))).astype(
            np.int32
        ),
        "minimizer": minimizers[starts].view(np.int64),
        "recurs": np.logical_or.reduceat(minimizer_recurs, starts),
    }


def _find_candidate_chunks(
    texts: DataFrame, runs: DataFrame, window: int, keep: workspace.Materializer
) -> DataFrame:
    """Return chunks with repeated minimizers as ``content``, ``first_word``, ``text`` and ``piece`` (the chunk id)."""
    run_id = xxhash64("content", "start")
    is_repeated = (F.min(run_id) != F.max(run_id)) | F.max("recurs")
    repeated_minimizers = keep(
        runs.groupBy("minimizer")
        .agg(is_repeated.alias("repeats"))
        .filter("repeats")
        .select("minimizer")
    )
    candidate_spans = keep(
        runs.join(repeated_minimizers, "minimizer", "left_semi")
        .groupBy("content")
        .agg(_collect_spans())
    )
    chunks = map_text_batches(
        texts.join(candidate_spans, "content"),
        partial(_extract_chunks, window=window),
        "content binary, first_word int, text binary",
    )
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    row_id = shiftleft(spark_partition_id().cast("long"), _ROW_BITS) + row_index
    return chunks.distinct().withColumn("piece", shiftleft(row_id, _OFFSET_BITS))


def _extract_chunks(texts: pa.RecordBatch, window: int) -> dict:
    """Extract the words covered by each text's window ``spans`` as whitespace-normalized chunks of bounded length."""
    words = WordBatch(texts["text"])
    rows, starts, stops = _merge_spans(texts["spans"])
    span_indices, chunk_indices = expand_segments(
        -((starts - stops) // _WINDOWS_PER_CHUNK)
    )
    rows = rows[span_indices]
    starts = starts[span_indices] + chunk_indices * _WINDOWS_PER_CHUNK
    last_words = (
        np.minimum(stops[span_indices], starts + _WINDOWS_PER_CHUNK) + window - 2
    )
    byte_ranges = zip(
        words.starts[words.offsets[rows] + starts],
        words.ends[words.offsets[rows] + last_words],
    )
    return {
        "content": texts["content"].take(rows),
        "first_word": starts.astype(np.int32),
        "text": pa.array(
            [
                b" ".join(words.data[start:end].tobytes().split())
                for start, end in byte_ranges
            ],
            pa.binary(),
        ),
    }


def _build_edges(chunks: pa.RecordBatch, window: int) -> dict:
    """Build one edge per window, with its hash, the previous window's hash and its source position."""
    words = WordBatch(chunks["text"])
    hashes = sequence_hashes(words.vocabulary().hashes(), window).view(np.int64)
    rows, positions, window_starts = _enumerate_windows(words, window)
    return {
        "edge": hashes[window_starts],
        "previous": np.where(positions > 0, hashes[window_starts - 1], _NO_EDGE),
        "place": chunks["piece"].to_numpy()[rows] + positions,
    }


def _chunk_and_offset() -> tuple[Column, Column]:
    offset = col("place").bitwiseAND(_WINDOWS_PER_CHUNK - 1)
    return col("place") - offset, offset.cast("int")


def _compact_paths(edges: DataFrame, keep: workspace.Materializer) -> DataFrame:
    """Return the first ``edge`` and the ``length`` (in edges) of each repeated non-branching path.

    An edge extends a path if it always has the same predecessor and both have the same count, meaning that no
    occurrence enters or leaves between them. The first occurrences of a path's edges are therefore contiguous in
    one chunk, so sorting by source position orders the path without iterative traversal.
    """
    unique_predecessor = when(
        F.min("previous") == F.max("previous"), nullif(F.min("previous"), lit(_NO_EDGE))
    )
    repeated_edges = keep(
        edges.groupBy("edge")
        .agg(
            count("*").alias("times"),
            unique_predecessor.alias("previous"),
            F.min("place").alias("place"),
        )
        .filter(col("times") > 1)
    )
    predecessors = repeated_edges.select(
        col("edge").alias("previous"), "times", lit(True).alias("continues")
    )
    linked_edges = repeated_edges.join(
        predecessors, ["previous", "times"], "left"
    ).withColumn("piece", _chunk_and_offset()[0])
    window_spec = (
        Window.partitionBy("piece")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_edge = last(
        when(col("continues").isNull(), col("edge")), ignorenulls=True
    ).over(window_spec)
    paths = linked_edges.select("piece", first_edge.alias("edge")).groupBy(
        "piece", "edge"
    )
    return paths.agg(count("*").cast("int").alias("length")).drop("piece")


def _verify_spans(
    occurrences: DataFrame, chunks: DataFrame, window: int, keep: workspace.Materializer
) -> DataFrame:
    """Return ``content``, ``start`` and ``stop`` for path occurrences confirmed as duplicates by their digest."""
    chunk_id, offset = _chunk_and_offset()
    chunk_spans = occurrences.select(
        chunk_id, offset, offset + col("length") + (window - 1)
    ).toDF("piece", "start", "stop")
    candidates = chunks.join(
        chunk_spans.groupBy("piece").agg(_collect_spans()), "piece"
    )
    spans = keep(
        map_text_batches(
            candidates,
            _read_spans,
            "content binary, start int, stop int, digest binary",
        )
    )
    false_positives = keep(
        spans.groupBy("digest").count().filter(col("count") == 1).select("digest")
    )
    return spans.join(false_positives, "digest", "left_anti").select(
        "content", "start", "stop"
    )


def _read_spans(chunks: pa.RecordBatch) -> dict:
    words = WordBatch(chunks["text"])
    rows, starts, stops = _flatten_spans(chunks["spans"])
    byte_ranges = zip(
        words.starts[words.offsets[rows] + starts],
        words.ends[words.offsets[rows] + stops - 1],
    )
    first_words = chunks["first_word"].to_numpy()[rows]
    return {
        "content": chunks["content"].take(rows),
        "start": (first_words + starts).astype(np.int32),
        "stop": (first_words + stops).astype(np.int32),
        "digest": pa.array(
            [
                sha256(words.data[start:end]).digest()[:_DIGEST_BYTES]
                for start, end in byte_ranges
            ],
            pa.binary(),
        ),
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    rows, starts, stops = _merge_spans(spans)
    stops = np.minimum(stops, words.counts[rows])
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    start_bytes = words.starts[words.offsets[rows] + starts]
    next_word_starts = np.append(words.starts, len(words.data))[
        words.offsets[rows] + stops
    ]
    end_bytes = np.minimum(next_word_starts, words.bounds[rows + 1])
    segment_lengths = np.diff(
        np.column_stack([start_bytes, end_bytes]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    cleaned_texts = pack_bytes(
        words.bounds - counts_to_offsets(end_bytes - start_bytes)[span_offsets],
        words.data[keep_mask],
    )
    return pack_struct(
        text=pc.if_else(texts.is_valid(), cleaned_texts, None).view(pa.string()),
        n_words=words.counts,
        n_removed=segment_sums(stops - starts, span_offsets),
        removed_spans=pack_lists(
            span_offsets,
            pack_struct(start=starts.astype(np.int32), stop=stops.astype(np.int32)),
        ),
    )
