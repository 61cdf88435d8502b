"""Deduplicate passages across the corpus using sharded Aho-Corasick automata.

A single automaton of all repeated passages would not fit on one machine, and scanning the corpus
against every shard would take quadratic time. Passages and text are therefore co-partitioned. A
window's *anchor* is its word n-gram with the minimum hash, and consecutive windows that share an
anchor form a *segment* (or stretch). Identical windows have the same anchor, so a segment can only
match within its anchor's shard.

1. Scan all documents once to count anchors. Segments with a unique anchor cannot contain a
   duplicate and are filtered out.
2. Shuffle the remaining segments to their shards. Each shard verifies which passages are repeated
   and compiles them into an automaton.
3. Scan each shard's text with its automaton to find every exact occurrence of each passage. Remove
   all but the earliest occurrence from the documents.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    flatten,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from cupel.llm.batches import (
    Batches,
    rows_to_batch,
    is_run_start,
    iter_rows,
    concat_ranges,
    split_batches,
    rebatch_by_key,
)
from cupel.llm.census import find_duplicate_key_records
from cupel.llm.documents import KEY_COLUMNS, annotate, select_keyed_texts, sanitize_text
from cupel.llm.words import Words, split_exact_words, ngram_hashes
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize, temporary_tables

# ``owner`` hashes both the document id and the text, since many documents may have a null id.
_ANCHOR_DTYPE = np.dtype([("key", "<i8"), ("owner", "<i8"), ("start", "<i4")])
_SPAN_SCHEMA = pa.schema(
    {**dict.fromkeys(KEY_COLUMNS, pa.int64()), "start": pa.int32(), "end": pa.int32()}
)
_SEGMENT_SCHEMA = pa.schema(
    [("shard_key", pa.int64()), *_SPAN_SCHEMA, ("text", pa.binary())]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)

_SEGMENT_BATCH_SIZE = 20_000
_SEGMENTS_PER_SHARD = 1000
_MAX_CACHED_WINDOWS = 100_000


class _Span(NamedTuple):
    """A byte range in a document. Spans sort in corpus order."""

    id: int
    variant: int
    start: int
    end: int


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 20, hot_anchor_stretches: int = 1000
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same
    document. Words must match exactly, but the whitespace between them may differ. Duplicates are
    detected on the original input, before any removal. Returns the remaining ``text``, the original
    ``n_words``, ``n_removed``, and ``removed_spans`` as UTF-8 byte ranges of the original text.

    Text that is null, empty or shorter than the window is unchanged. Duplicate rows do not count as
    earlier occurrences of each other; see :mod:`cupel.llm.documents` for duplicate rows, null ids
    and column name conflicts. Empty input returns no rows. Anchors with more than
    ``hot_anchor_stretches`` segments are sharded by window instead, without affecting the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_keyed_texts(docs).withColumn("owner", xxhash64(*KEY_COLUMNS))
    with temporary_tables() as store:
        duplicate_anchors = find_duplicate_key_records(
            texts, partial(_build_anchor_records, window), _ANCHOR_DTYPE
        )
        duplicate_anchors = store(duplicate_anchors.drop("start"))
        hot_anchors = (
            duplicate_anchors.groupBy("key")
            .count()
            .where(col("count") > hot_anchor_stretches)
        )
        anchors = lookup_join(duplicate_anchors, hot_anchors, ["key"]).groupBy("owner")
        anchors = anchors.agg(
            collect_list(when(col("count").isNull(), col("key"))).alias("anchors"),
            collect_list(when(col("count").isNotNull(), col("key"))).alias(
                "hot_anchors"
            ),
        )
        duplicate_spans = (
            texts.join(store(anchors), "owner")
            .mapInArrow(
                partial(_cut_stretches, window), from_arrow_schema(_SEGMENT_SCHEMA)
            )
            .repartition("shard_key")
            .sortWithinPartitions("shard_key")
            .mapInArrow(
                partial(_search_shards, window), from_arrow_schema(_SPAN_SCHEMA)
            )
        )
        spans = flatten(sort_array(collect_set(array("start", "end")))).alias("spans")
        annotations = materialize(duplicate_spans.groupBy(*KEY_COLUMNS).agg(spans))

    text = col("doc.text")
    deduplicated = arrow_udf(_remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        sanitize_text(text), col("spans")
    )
    output_columns = {
        field.name: deduplicated[field.name] for field in _REMOVAL_RESULT_TYPE
    }
    return annotate(
        docs,
        annotations,
        {**output_columns, "text": when(text.isNotNull(), deduplicated.text)},
    )


def _find_anchor_segments(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's anchor and the starting word indices of its first and last windows."""
    # Shorter anchors produce fewer segments but more chance matches.
    anchor_words = max(2 * window // 5, 1)
    hashes = ngram_hashes(words.hashes, anchor_words)
    n_windows = max(len(words.hashes) - window + 1, 0)
    min_hashes = hashes[:n_windows].copy()
    for offset in range(1, window - anchor_words + 1):
        np.minimum(min_hashes, hashes[offset : offset + n_windows], out=min_hashes)

    in_bounds = words.text_no[:n_windows] == words.text_no[window - 1 :]
    is_start = (
        is_run_start(min_hashes)
        | is_run_start(in_bounds)
        | is_run_start(words.text_no[:n_windows])
    )
    # A segment ends when its anchor leaves the window, even if the next anchor has the same hash.
    is_start[1:] |= hashes[: max(n_windows - 1, 0)] == min_hashes[:-1]
    first = np.flatnonzero(is_start)
    last = np.r_[first, n_windows][1:] - 1
    first, last = first[in_bounds[first]], last[in_bounds[first]]
    # Minimum hashes are biased low, so rehash them to distribute the anchors evenly.
    return ngram_hashes(min_hashes[first], 1).view(np.int64), first, last


def _build_anchor_records(window: int, batch: pa.RecordBatch) -> np.ndarray:
    words = split_exact_words(batch["text"])
    anchors, first, _ = _find_anchor_segments(words, window)
    records = np.empty(len(anchors), _ANCHOR_DTYPE)
    records["key"], records["start"] = anchors, words.starts[first]
    records["owner"] = batch["owner"].to_numpy()[words.text_no[first]]
    return records


def _cut_stretches(window: int, batches: Batches) -> Batches:
    """Yield segments with duplicate anchors. Rows with null text are known duplicate spans."""
    combiner = _HotWindowCombiner()
    for batch in split_batches(batches):
        words = split_exact_words(batch["text"])
        anchors, first, last = _find_anchor_segments(words, window)
        mask = np.isin(anchors, batch["anchors"].flatten())
        for rows in _extract_segments(
            batch, words, anchors[mask], first[mask], last[mask] + window - 1
        ):
            yield rows_to_batch(rows, _SEGMENT_SCHEMA)

        mask = np.isin(anchors, batch["hot_anchors"].flatten())
        if mask.any():
            window_starts = concat_ranges(first[mask], (last - first + 1)[mask])
            hashes = ngram_hashes(words.hashes, window)[window_starts].view(np.int64)
            for rows in _extract_segments(
                batch, words, hashes, window_starts, window_starts + window - 1
            ):
                yield rows_to_batch(combiner.thin_out(rows), _SEGMENT_SCHEMA)
    yield rows_to_batch(combiner.release(), _SEGMENT_SCHEMA)


def _extract_segments(
    batch: pa.RecordBatch,
    words: Words,
    shard_keys: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> Iterator[list[tuple]]:
    """Yield batches of segment rows, each covering the words ``first`` through ``last``."""
    keys = list(iter_rows(batch, *KEY_COLUMNS))
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    ends = words.starts[last] + words.lengths[last]
    segments = np.column_stack(
        [shard_keys, words.text_no[first], words.starts[first], ends]
    )
    for offset in range(0, len(segments), _SEGMENT_BATCH_SIZE):
        yield [
            (shard_key, *keys[row], start, end, texts[row][start:end])
            for shard_key, row, start, end in segments[
                offset : offset + _SEGMENT_BATCH_SIZE
            ].tolist()
        ]


class _HotWindowCombiner:
    """Map-side combiner for hot anchors that shuffles only the earliest copy of each window."""

    def __init__(self):
        self._earliest: dict[bytes, tuple] = {}

    def thin_out(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        duplicate_spans = []
        for row in rows:
            cached_row = self._earliest.setdefault(row[-1], row)
            if cached_row != row:
                self._earliest[row[-1]] = min(cached_row, row)
                duplicate_spans.append(_Span(*max(cached_row, row)[1:-1]))
            if len(self._earliest) > _MAX_CACHED_WINDOWS:
                yield from self.release()
        for span in _merge_spans(duplicate_spans):
            yield span.id ^ span.variant, *span, None

    def release(self) -> Iterable[tuple]:
        cached, self._earliest = self._earliest, {}
        return cached.values()


def _search_shards(window: int, batches: Batches) -> Batches:
    for shard in rebatch_by_key(batches, "shard_key", _SEGMENTS_PER_SHARD):
        yield shard.filter(shard["text"].is_null()).select(_SPAN_SCHEMA.names)
        yield rows_to_batch(
            _find_duplicate_spans(shard.drop_null(), window), _SPAN_SCHEMA
        )


def _find_duplicate_spans(segments: pa.RecordBatch, window: int) -> Iterator[_Span]:
    """Return the spans of all but the earliest occurrence of each repeated passage in a shard."""
    words = split_exact_words(segments["text"])
    first, word_counts = _find_repeated_passages(words, window)
    if not len(first):
        return iter(())

    # One character per byte, one space around each word, and a newline between segments.
    normalized = b" \n ".join(
        b" ".join(text.split()) for text in segments["text"].to_pylist()
    )
    search_text = f" {normalized.decode('latin-1')} "
    space_after = np.cumsum(words.lengths + 1) + 2 * words.text_no
    starts = (space_after - words.lengths - 1)[first]
    ends = space_after[first + word_counts - 1] + 1
    bounds = zip(starts.tolist(), ends.tolist(), word_counts.tolist(), strict=True)
    passages = {search_text[start:end]: length for start, end, length in bounds}

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, passage in enumerate(passages):
        automaton.add_word(passage, passage_id)
    automaton.make_automaton()
    match_ends, passage = np.array(list(automaton.iter(search_text))).T

    last = np.searchsorted(space_after, match_ends)
    first = last + 1 - np.array(list(passages.values()))[passage]
    doc_id, variant, base_offset = (
        segments[c].to_numpy()[words.text_no[last]] for c in (*KEY_COLUMNS, "start")
    )
    start = base_offset + words.starts[first]
    end = base_offset + words.starts[last] + words.lengths[last]
    order = np.lexsort((start, variant, doc_id, passage))
    spans = np.column_stack([doc_id, variant, start, end])[order]
    is_earliest = is_run_start(passage[order])
    is_duplicate = (spans != spans[is_earliest][np.cumsum(is_earliest) - 1]).any(axis=1)
    return _merge_spans(map(_Span._make, spans[is_duplicate].tolist()))


def _find_repeated_passages(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and word count of each repeated passage in the segments.

    A passage is a maximal run of repeated windows that always occur together, so the automaton
    matches the whole passage wherever any of its windows occurs.
    """
    window_counts = _ngram_frequencies(words, window)
    extended_counts = _ngram_frequencies(words, window + 1)
    always_adjacent = (extended_counts == window_counts[:-1]) & (
        extended_counts == window_counts[1:]
    )
    first = np.flatnonzero((window_counts > 1) & np.r_[True, ~always_adjacent])
    last = np.flatnonzero((window_counts > 1) & np.r_[~always_adjacent, True])
    return first, last - first + window


def _ngram_frequencies(words: Words, length: int) -> np.ndarray:
    """Return the frequency of the n-gram at each position, or 0 if it spans multiple segments."""
    hashes, in_bounds = words.ngrams(length)
    _, inverse, counts = np.unique(
        hashes[in_bounds], return_inverse=True, return_counts=True
    )
    frequencies = np.zeros(len(hashes), np.int64)
    frequencies[in_bounds] = counts[inverse]
    return frequencies


def _merge_spans(spans: Iterable[_Span]) -> Iterator[_Span]:
    """Sort spans and merge those that overlap."""
    current = None
    for span in sorted(spans):
        if current and current[:2] == span[:2] and span.start <= current.end:
            current = _Span(*current[:3], max(current.end, span.end))
        else:
            if current:
                yield current
            current = span
    if current:
        yield current


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's spans, given as a flattened list of sorted (start, end) pairs."""
    chunks = []
    for batch in split_batches([pa.record_batch({"text": texts, "spans": spans})]):
        rows = zip(
            batch["text"].cast(pa.large_binary()).to_pylist(),
            batch["spans"],
            strict=True,
        )
        chunks.append(
            pa.array(
                [_without(text, text_spans.values) for text, text_spans in rows],
                _REMOVAL_RESULT_TYPE,
            )
        )
    return pa.chunked_array(chunks, _REMOVAL_RESULT_TYPE).combine_chunks()


def _without(text: bytes, spans: pa.Array | None) -> tuple:
    n_words = len(text.split())
    if spans is None:
        return text, n_words, 0, []
    starts, ends = spans.to_numpy().reshape(-1, 2).T
    ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.r_[True, has_gap]].tolist()
    ends = ends[np.r_[has_gap, True]].tolist()
    removed_spans = list(zip(starts, ends, strict=True))
    gaps = pairwise([(0, 0), *removed_spans, (len(text), 0)])
    remaining_text = b"".join(text[start:end] for (_, start), (end, _) in gaps)
    return remaining_text, n_words, n_words - len(remaining_text.split()), removed_spans
