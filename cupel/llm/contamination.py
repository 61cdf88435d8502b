"""Detect test items in training documents, including reworded or truncated copies.

Rare n-grams from the items serve as seeds. Documents are streamed against the seed index, and the
passage around each hit is aligned with its item word by word (Smith and Waterman, 1981).

An n-gram is rare if its words are so infrequent in the corpus that they are unlikely to be adjacent
by chance. The n-gram's own frequency cannot be used, because an item that has leaked a million
times would then have no seeds.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, octet_length, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm.batches import Batches, rows_to_batch, iter_rows, split_batches
from cupel.llm.census import tree_sum_partitions
from cupel.llm.documents import KEY_COLUMNS, annotate, select_keyed_texts, sanitize_text
from cupel.llm.spreading import with_exclusive_prefix_sum
from cupel.llm.words import Words, ngram_hashes, split_normalized_words
from cupel.operators.joins import union_by_name
from cupel.sources.scratch import materialize

_MATCH_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*KEY_COLUMNS, "item_id", "score"], pa.int64()),
        "similarity": pa.float64(),
    }
)

# A matching word scores 2. A substitution, insertion or deletion has a penalty of 1.
_MATCH_SCORE = 2

_WORD_SLOTS = 1 << 18
_FILTER_SLOTS_PER_SEED = 16


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for selecting seeds and for flagging a match as contamination."""

    seed_bits: float = 26.0  # a seed is expected by chance once in 2 ** seed_bits words
    seed_words: int = (
        5  # an n-gram of this length is a seed regardless of word frequency
    )
    min_similarity: float = (
        0.5  # as a fraction of the score of a verbatim copy of the item
    )
    enough_words: int = (
        13  # the score of this many verbatim words is flagged for any item
    )
    least_words: int = (
        5  # a score below that of this many verbatim words is never flagged
    )

    def needed_score(self, item_length: int) -> float:
        required_words = min(self.min_similarity * item_length, self.enough_words)
        return _MATCH_SCORE * max(required_words, self.least_words)


def find_contamination(
    docs: DataFrame,
    items_df: DataFrame,
    evidence: ContaminationThresholds = ContaminationThresholds(),
    *,
    block_bytes: int = 1 << 24,
) -> DataFrame:
    """Flag documents as ``contaminated`` by the items in ``items_df`` (``item_id``, ``text``).

    Case and punctuation are ignored. Also adds the matched ``item_ids``, the best alignment
    ``score``, and the best ``similarity`` (the score as a fraction of a verbatim copy's score).
    Clean documents get an empty id array and zeros.

    A null or empty text is clean. An item that is null or shorter than ``least_words`` never
    matches, and one with a null id flags documents but is not listed. Items are deduplicated. See
    :mod:`cupel.llm.documents` for duplicate rows, null ids and column name collisions. Empty input
    returns no rows. Items are broadcast in blocks of about ``block_bytes`` of text. Each block
    requires one scan of the documents, with no shuffle.
    """
    texts_df = select_keyed_texts(docs)
    word_counts = tree_sum_partitions(
        texts_df.select("text"), _count_words, _WORD_SLOTS
    )
    # Smooth the counts so that an unseen word is rare even in a small corpus.
    surprisal = np.log2((word_counts.sum() + _WORD_SLOTS) / (word_counts + 1))

    match_dfs = []
    for block in _split_item_blocks(items_df, block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(
            _build_seed_index(block, surprisal, evidence)
        )
        match_documents = partial(_match_documents, index, evidence)
        match_dfs.append(
            texts_df.mapInArrow(match_documents, from_arrow_schema(_MATCH_SCHEMA))
        )
    matches_by_doc = union_by_name(*match_dfs).groupBy(*KEY_COLUMNS)
    annotations_df = matches_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("score").alias("score"),
        F.max("similarity").alias("similarity"),
    )
    result_columns = {
        "contaminated": "score IS NOT NULL",
        "item_ids": "nvl(item_ids, array())",
        "score": "nvl(score, 0)",
        "similarity": "nvl(similarity, 0)",
    }
    return annotate(docs, materialize(annotations_df), result_columns)


def alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    """Return the best local alignment score of two word arrays, computed one DP row at a time."""
    gap_penalties = np.arange(len(passage))
    prev_row = np.zeros(len(passage) + 1, np.int64)
    best_scores = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        row = np.maximum(
            prev_row[:-1] + np.where(passage == word, _MATCH_SCORE, -1),
            prev_row[1:] - 1,
        )
        # The gap penalty is linear, so all gaps along the row reduce to one running maximum.
        prev_row[1:] = (
            np.maximum.accumulate(np.maximum(row, 0) + gap_penalties) - gap_penalties
        )
        np.maximum(best_scores, prev_row, out=best_scores)
    return int(best_scores.max())


def _split_item_blocks(items_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks of at most ``block_bytes`` plus one item."""
    df = items_df.select(
        col("item_id").cast("long"), sanitize_text(col("text")).alias("text")
    )
    df = df.distinct().withColumn("bytes", octet_length("text") + 8)
    (total_bytes,) = df.agg(F.sum("bytes")).first()
    if (total_bytes or 0) <= block_bytes:
        yield df.toArrow()
        return
    offsets_df = materialize(
        with_exclusive_prefix_sum(df, [], ["item_id", "text"], "bytes", "before")
    )
    for start in range(0, total_bytes, block_bytes):
        yield offsets_df.where(
            col("before").between(start, start + block_bytes - 1)
        ).toArrow()


def _count_words(batches: Batches) -> np.ndarray:
    counts = np.zeros(_WORD_SLOTS, np.int64)
    for batch in split_batches(batches):
        np.add.at(
            counts,
            _hash_to_slots(split_normalized_words(batch["text"]).hashes, _WORD_SLOTS),
            1,
        )
    return counts


def _hash_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_slots - 1)


def _build_seed_index(
    items: pa.Table, surprisal: np.ndarray, evidence: ContaminationThresholds
) -> dict:
    """Index the items' words and the shortest rare n-gram starting at each, sorted by seed hash."""
    words = split_normalized_words(items["text"].combine_chunks())
    cumulative_bits = np.r_[
        0, np.cumsum(surprisal[_hash_to_slots(words.hashes, _WORD_SLOTS)])
    ]
    seeds = np.zeros_like(words.hashes)
    needs_seed = np.ones(len(words.hashes), bool)
    for length in range(2, evidence.seed_words + 1):
        hashes, is_complete = words.ngrams(length)
        is_rare = (
            cumulative_bits[length:] - cumulative_bits[: len(hashes)]
            >= evidence.seed_bits
        )
        is_rare |= length == evidence.seed_words
        positions = np.flatnonzero(is_complete & is_rare & needs_seed[: len(hashes)])
        seeds[positions], needs_seed[positions] = hashes[positions], False

    positions = np.flatnonzero(~needs_seed)
    positions = positions[np.argsort(seeds[positions])]
    seed_filter = np.zeros(
        1 << (_FILTER_SLOTS_PER_SEED * len(positions)).bit_length(), bool
    )
    seed_filter[_hash_to_slots(seeds[positions], len(seed_filter))] = True
    item_indices = words.text_no[positions]
    return {
        "item_ids": items["item_id"].to_pylist(),
        "words": words.hashes,
        "bounds": words.bounds,
        "sieve": seed_filter,
        "seeds": seeds[positions],
        "holders": np.column_stack(
            [item_indices, positions - words.bounds[item_indices]]
        ).astype(np.int32),
    }


def _match_documents(
    broadcast: Broadcast, evidence: ContaminationThresholds, batches: Batches
) -> Batches:
    index = broadcast.value
    for batch in split_batches(batches):
        words = split_normalized_words(batch["text"])
        keys = list(iter_rows(batch, *KEY_COLUMNS))
        matches = []
        for text_idx, item_idx, starts in _find_seed_hits(words, index, evidence):
            item = index["words"][slice(*index["bounds"][item_idx : item_idx + 2])]
            text = words.hashes[slice(*words.bounds[text_idx : text_idx + 2])]
            min_score = evidence.needed_score(len(item))
            score = _best_alignment_score(
                item, _extract_candidate_passages(text, starts, len(item)), min_score
            )
            if score >= min_score:
                similarity = score / (_MATCH_SCORE * len(item))
                matches.append(
                    (*keys[text_idx], index["item_ids"][item_idx], score, similarity)
                )
        yield rows_to_batch(matches, _MATCH_SCHEMA)


def _find_seed_hits(
    words: Words, index: dict, evidence: ContaminationThresholds
) -> Iterator[tuple[int, int, set]]:
    """Yield each text and item that share a seed, with the item's candidate start positions.

    The same question phrasing can occur in thousands of items and hundreds of times in one text, so
    positions are expanded for only one item at a time.
    """
    for text_idx, seeds in _find_seed_positions(words, index, evidence).items():
        hits_by_item = defaultdict(list)
        for index_range, positions in seeds.items():
            for item_idx, offset in index["holders"][slice(*index_range)].tolist():
                hits_by_item[item_idx].append((offset, positions))
        for item_idx, hits in hits_by_item.items():
            yield text_idx, item_idx, {
                position - offset
                for offset, positions in hits
                for position in positions
            }


def _find_seed_positions(
    words: Words, index: dict, evidence: ContaminationThresholds
) -> dict[int, dict[tuple, list]]:
    """Return the word positions of seed hits, keyed by text and then by the seed's index range."""
    positions_by_text = defaultdict(lambda: defaultdict(list))
    for length in range(2, evidence.seed_words + 1):
        hashes = ngram_hashes(words.hashes, length)
        positions = np.flatnonzero(
            index["sieve"][_hash_to_slots(hashes, len(index["sieve"]))]
        )
        positions = positions[
            words.text_no[positions] == words.text_no[positions + length - 1]
        ]
        starts = np.searchsorted(index["seeds"], hashes[positions])
        ends = np.searchsorted(index["seeds"], hashes[positions], "right")
        text_indices = words.text_no[positions]
        hits = np.column_stack(
            [text_indices, positions - words.bounds[text_indices], starts, ends]
        )[starts < ends]
        for text_idx, position, *index_range in hits.tolist():
            positions_by_text[text_idx][tuple(index_range)].append(position)
    return positions_by_text


def _extract_candidate_passages(
    text: np.ndarray, starts: set[int], item_length: int
) -> Iterator[np.ndarray]:
    """Yield the passages at ``starts``, padded by ``item_length`` per side, merging overlaps."""
    first = last = min(starts)
    for start in sorted(starts):
        if start - last > 3 * item_length:
            yield text[max(first - item_length, 0) : last + 2 * item_length]
            first = start
        last = start
    yield text[max(first - item_length, 0) : last + 2 * item_length]


def _best_alignment_score(
    item: np.ndarray, passages: Iterator[np.ndarray], min_score: float
) -> int:
    """Return the best score. Passages sharing too few words to reach ``min_score`` count as 0."""
    best_score, item_words = 0, item.tolist()
    for passage in passages:
        passage_words = set(passage.tolist())
        if (
            _MATCH_SCORE * sum(word in passage_words for word in item_words)
            >= min_score
        ):
            best_score = max(best_score, alignment_score(item, passage))
    return best_score
