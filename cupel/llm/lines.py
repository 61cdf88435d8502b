"""Remove lines that are within a small edit distance of an earlier line in the corpus.

If a line is split into k + 1 segments, any k edits leave one intact and near its original position
(Li et al., "Pass-Join", 2011). Since k grows with line length, probing every length and shift would
take k^3 keys. Each segment is therefore indexed by its minimizer (an n-gram selected by hash), a
length band and a position bucket. A line probes with the minimizers of all its windows, which
include the minimizer of any segment it contains. This step shuffles only hashes. Candidate pairs
are filtered by character counts, then verified with a banded bit-parallel edit distance.

In a large corpus, most long lines share a segment with an unrelated line. Long lines are therefore
split into k + 2 segments, of which two stay intact, and pairs that share only one are discarded.

Templated text can give a million distinct lines the same segment. Such hot blocks are subdivided by
the rarest character n-grams of their lines, some of which any two near-duplicates must share.

Variants of one line form a cluster (the ``family`` column), whose pairs are never materialized. A
line is sent once to each cluster in which it has a candidate, and compared until its first match.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, count, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    array_union,
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rank,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cupel.llm.batches import (
    Batches,
    is_run_start,
    buffer_arrays,
    concat_ranges,
    split_batches,
    rebatch_by_key,
)
from cupel.llm.documents import (
    KEY_COLUMNS,
    WORD_PATTERN,
    annotate,
    select_keyed_texts,
    remove_lines,
)
from cupel.llm.meetings import FULL_WEIGHT, KeyArrays, find_key_collisions
from cupel.llm.spreading import replicate_to_cells
from cupel.llm.words import HASH_MULTIPLIER
from cupel.operators.graph import find_connected_components
from cupel.operators.joins import lookup_join, union_by_name, semi_join
from cupel.session import preferring
from cupel.settings import MAX_BROADCAST_KEYS
from cupel.sources.scratch import materialize, temporary_tables

_SEGMENT_DTYPES = {
    "key": np.uint64,
    "line": np.int64,
    "weight": np.uint8,
    "probes": bool,
}
# The maximum length of a Spark string.
_MAX_LINE_LENGTH = 2**31 - 1
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_LINE_BATCH_SIZE = 2000
_SKETCH_BATCH_SIZE = 20_000
_TEXT_BATCH_SIZE = 4000
_BUFFERED_PAIRS = 1 << 19
_SKETCH_BINS = 64
# The keys are larger than the text, so bands run in passes, with only one pass's keys on disk.
_NUM_PASSES = 3
# Small pages let a pass skip other bands' lines. Texts and hashes need no dictionary encoding.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "false",
}
# In blocks larger than this, each line is first compared with one of this many preceding lines.
_NEIGHBOURS = 8
# In blocks larger than this, it is worth separating the largest cluster before generating pairs.
_SMALL_BLOCK_SIZE = 64
# Lines that allow at most this many edits may have too few rare n-grams for one-n-gram signatures.
_SMALL_EDIT_LIMIT = 3
# The shuffle budget of a pass is half the bytes of the distinct lines, but no less than this.
_MIN_PASS_BYTES = 1 << 27
_SKETCHED_ROW_BYTES = 128
# Pairs whose band fits in a machine word are compared in batches, one span of characters at a time.
_WORD_BITS = 64
_PAIR_BATCH_SIZE = 4096
_SPAN_LENGTH = 32
_MAX_VECTORIZED_LENGTH = 2000
# All other pairs build their match bitmasks for this many columns at a time.
_COLUMN_BATCH_SIZE = 1024


@dataclass(frozen=True)
class EditTolerance:
    """Two lines may differ by one edit per ``characters_per_edit`` characters of the shorter one,
    up to ``max_edits`` if given. An edit inserts, deletes or substitutes one code point.
    """

    max_edits: int = _MAX_LINE_LENGTH
    characters_per_edit: int = 20

    def __post_init__(self):
        if self.max_edits < 0 or self.characters_per_edit < 2:
            raise ValueError(
                "max_edits must be at least 0 and characters_per_edit at least 2"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(lengths // self.characters_per_edit, self.max_edits)


class _LengthBand(NamedTuple):
    """Lines of ``least`` to ``most`` characters, which probe for equally long or shorter matches."""

    least: int
    most: int
    shortest: int  # minimum length of a matching line
    window: int  # minimum segment length of a matching line
    zone: int  # width of a position bucket
    intact: int  # segments of a matching line minus its allowed edits


class _ScratchStore(NamedTuple):
    """Materializes tables, in multiple passes if needed to keep shuffles proportional to the text."""

    store: Callable[[DataFrame], DataFrame]
    text_bytes: int

    def in_turns(
        self, rows: DataFrame, split_col: str, shuffle_bytes: int, transform: Callable
    ) -> DataFrame:
        """Apply ``transform`` to the rows in passes, giving it a store scoped to each pass."""
        budget_bytes = max(self.text_bytes / 2, _MIN_PASS_BYTES)
        num_passes = max(math.ceil(shuffle_bytes / budget_bytes), 1)
        results = []
        for pass_idx in range(num_passes):
            with temporary_tables() as pass_store:
                results.append(
                    self.store(
                        transform(
                            rows.where(pmod(split_col, num_passes) == pass_idx),
                            pass_store,
                        )
                    )
                )
        return union_by_name(*results)

    def pick(
        self,
        members: DataFrame,
        line_ids: DataFrame,
        transform: Callable = lambda df: df,
    ) -> DataFrame:
        """Semi-join ``members`` on ``line``. Texts are shuffled only if the ids are too many to broadcast."""
        line_ids = self.store(line_ids.select("line").distinct())
        if line_ids.count() <= MAX_BROADCAST_KEYS.value(members.sparkSession):
            return self.store(
                transform(members.join(broadcast(line_ids), "line", "semi"))
            )

        def shuffle_join(subset: DataFrame, _: Callable) -> DataFrame:
            return transform(subset.join(line_ids, "line", "semi"))

        return self.in_turns(members, "line", self.text_bytes, shuffle_join)


def remove_similar_lines(
    docs: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    *,
    cell_rows: int = 1000,
) -> DataFrame:
    """Remove each line within ``tolerance`` of an earlier line, even one that is itself removed.

    Lines are ordered by document id, then by line number. Returns the remaining ``text``, the
    zero-based line numbers in ``removed_lines``, and how many of those were exact duplicates
    (``n_copied_lines``) or near-duplicates (``n_edited_lines``).

    Lines without a word are always kept, as is a null or empty text. A repeated row does not count
    as earlier than itself; see :mod:`cupel.llm.documents` for that, null ids and name collisions.
    Empty input gives empty output. If more than ``cell_rows`` distinct lines share a segment, they
    are split across several tasks, which does not affect the result.
    """
    with temporary_tables() as store, preferring(
        docs.sparkSession, _SCRATCH_WRITE_OPTIONS
    ):
        lines = store(_extract_lines(select_keyed_texts(docs)))
        distinct_lines = lines.where("NOT copied").withColumn(
            "first", struct(*KEY_COLUMNS, "line_no")
        )
        histogram = _line_size_histogram(distinct_lines)
        scratch = _ScratchStore(store, sum(histogram.values()))
        collisions = _find_segment_collisions(
            distinct_lines, tolerance, _plan_passes(tolerance, histogram), scratch
        )
        blocks = store(_build_candidate_blocks(collisions))
        members = _with_texts(blocks, distinct_lines, scratch)
        near_duplicates = members.join(
            _find_near_duplicate_lines(blocks, members, tolerance, cell_rows, scratch),
            "line",
        )
        removed_by_doc = union_by_name(
            lines.where("copied").select(*KEY_COLUMNS, "line_no", "copied"),
            near_duplicates.selectExpr("first.*", "false AS copied"),
        ).groupBy(*KEY_COLUMNS)
        line_numbers = sort_array(collect_set("line_no")).alias("numbers")
        exact_count = size(collect_set(when(col("copied"), col("line_no")))).alias(
            "copies"
        )
        removals = materialize(removed_by_doc.agg(line_numbers, exact_count))

    output_columns = {
        "text": remove_lines(col("doc.text"), col("numbers")),
        "removed_lines": "nvl(numbers, array())",
        "n_copied_lines": "bigint(nvl(copies, 0))",
        "n_edited_lines": "bigint(nvl(array_size(numbers) - copies, 0))",
    }
    return annotate(docs, removals, output_columns)


def within_edit_distance(first: np.ndarray, second: np.ndarray, limit: int) -> bool:
    """Return whether the edit distance between two code point arrays is at most ``limit``.

    An alignment must end on the final diagonal, so only ``limit`` + 1 diagonals matter. Each column
    of that band is stored as bit vectors of the deltas between adjacent cells (Hyyrö, 2003).
    """
    longer, shorter = (first, second) if len(first) >= len(second) else (second, first)
    length_diff = len(longer) - len(shorter)
    if length_diff > limit:
        return False
    # Strip the common prefix, then reverse both arrays to strip the common suffix.
    for _ in range(2):
        mismatches = np.flatnonzero(longer[: len(shorter)] != shorter)
        if not len(mismatches):
            return True
        longer = longer[mismatches[0] :][::-1]
        shorter = shorter[mismatches[0] :][::-1]
    if len(longer) <= limit:
        return True

    band_offset = (limit - length_diff) // 2
    band_mask = (2 << limit) - 1
    vert_neg = (1 << band_offset) - 1
    diag_bit = 1 << band_offset + length_diff
    match_masks = {}
    vert_pos = band_mask ^ vert_neg
    distance = length_diff
    for start in range(0, len(shorter), _COLUMN_BATCH_SIZE):
        chars = shorter[start : start + _COLUMN_BATCH_SIZE].tolist()
        alphabet = list(set(chars))
        longer_span = longer[
            max(start - band_offset, 0) : start + _COLUMN_BATCH_SIZE + limit
        ]
        bits = np.packbits(
            np.array(alphabet, longer.dtype)[:, None] == longer_span, 1, "little"
        )
        for char, row in zip(alphabet, bits, strict=True):
            match_masks[char] = int.from_bytes(row.tobytes(), "little") << max(
                band_offset - start, 0
            )
        for column, char in enumerate(chars):
            matches = match_masks[char] >> column & band_mask
            diag_zero = (
                (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
            ) & band_mask
            if not diag_zero & diag_bit:
                distance += 1
                if distance > limit:
                    return False
            horiz_pos = vert_neg | (diag_zero | vert_pos) ^ band_mask
            shifted = diag_zero >> 1
            vert_pos = diag_zero & vert_pos | (shifted | horiz_pos) ^ band_mask
            vert_neg = shifted & horiz_pos
    return True


def _within_edit_distance_bit_parallel(
    chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Vectorized :func:`within_edit_distance` for pairs with limits below the machine word width.

    ``starts`` and ``lengths`` have one row for the longer texts and one for the shorter.
    """
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(chars, (_WORD_BITS, _WORD_BITS + _SPAN_LENGTH)),
        _WORD_BITS + _SPAN_LENGTH,
    )
    distances = lengths[0] - lengths[1]
    active = np.flatnonzero(distances <= limits)
    band_offsets = (limits - distances) // 2
    diag_bit = np.uint64(1) << (band_offsets + distances)[active].astype(np.uint64)
    vert_neg = (np.uint64(1) << band_offsets[active].astype(np.uint64)) - 1
    vert_pos, offset = ~vert_neg, 0
    while len(active):
        longer = windows[
            starts[0, active] - band_offsets[active] + _WORD_BITS + offset
        ].T.copy()
        shorter = windows[
            starts[1, active] + _WORD_BITS + offset, :_SPAN_LENGTH
        ].T.copy()
        diag_zeros = _build_match_bitmasks(longer, shorter, limits[active].max())
        remaining = lengths[1, active] - offset
        for diag_zero in diag_zeros:
            diag_zero |= (((diag_zero & vert_pos) + vert_pos) ^ vert_pos) | vert_neg
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            shifted = diag_zero >> 1
            vert_pos = diag_zero & vert_pos | ~(shifted | horiz_pos)
            vert_neg = shifted & horiz_pos
        increments = (diag_zeros & diag_bit == 0) & (
            np.arange(_SPAN_LENGTH)[:, None] < remaining
        )
        distance = distances[active] + increments.view(np.uint8).sum(0, np.uint8)
        distances[active], offset = distance, offset + _SPAN_LENGTH
        pending = (distance <= limits[active]) & (remaining > _SPAN_LENGTH)
        active = active[pending]
        diag_bit = diag_bit[pending]
        vert_pos = vert_pos[pending]
        vert_neg = vert_neg[pending]
    return distances <= limits


def _build_match_bitmasks(
    longer: np.ndarray, shorter: np.ndarray, limit: int
) -> np.ndarray:
    """Return a mask per character of ``shorter``, with bit n set if ``longer`` has it n rows later.

    Each text is a column. Bits a byte or more beyond ``limit`` are left unset.
    """
    bits = np.zeros((*shorter.shape, 8), np.uint8)
    for byte in range(limit // 8 + 1):
        matches = np.zeros(shorter.shape, np.uint8)
        for shift in reversed(range(8 * byte, 8 * byte + 8)):
            matches += matches
            matches |= (longer[shift : shift + len(shorter)] == shorter).view(np.uint8)
        bits[:, :, byte] = matches
    return bits.view("<u8")[:, :, 0]


def _iter_length_bands(tolerance: EditTolerance) -> Iterator[_LengthBand]:
    """Yield bands for all lengths that allow an edit, each about twice as wide as its edit limit."""
    min_length = step = tolerance.characters_per_edit
    while min_length <= _MAX_LINE_LENGTH:
        max_length = min_length + max(2 * (min_length // step), min_length // 10)
        min_match_length = max(min_length - int(tolerance.edits(min_length)), step)
        min_edits = max(int(tolerance.edits(min_match_length)), 1)
        # An extra segment would make the segments of a short line too short to be selective.
        intact = FULL_WEIGHT if min_edits > _SMALL_EDIT_LIMIT else 1
        # Segments are shortest in the shortest match, or in the first that allows another edit.
        window = min(
            min_match_length // (min_edits + intact),
            step * (min_edits + 1) // (min_edits + 1 + intact),
        )
        yield _LengthBand(
            min_length,
            max_length,
            min_match_length,
            window,
            int(tolerance.edits(max_length)) + 1,
            intact,
        )
        min_length = max_length + 1


def _line_size_histogram(lines: DataFrame) -> dict[int, int]:
    """Map the minimum line size to the total bytes for each of a few hundred size buckets."""
    buckets = lines.groupBy(floor(log(1.03, "size"))).agg(F.min("size"), F.sum("bytes"))
    return {min_size: total_bytes for _, min_size, total_bytes in buckets.collect()}


def _plan_passes(
    tolerance: EditTolerance, histogram: dict[int, int]
) -> list[list[_LengthBand]]:
    """Group consecutive length bands into passes that cover roughly equal amounts of text."""

    def assign_pass(band: _LengthBand) -> int:
        midpoint = (band.least + band.most) / 2
        bytes_before = sum(
            total_bytes
            for min_size, total_bytes in histogram.items()
            if min_size < midpoint
        )
        return bytes_before * _NUM_PASSES // (sum(histogram.values()) + 1)

    return [
        list(bands) for _, bands in groupby(_iter_length_bands(tolerance), assign_pass)
    ]


def _extract_lines(texts: DataFrame) -> DataFrame:
    """Return the position, ``line`` id and ``copied`` flag of each line that contains a word.

    Only the first occurrence keeps its ``text``, so exact duplicates generate no keys. Partitions
    are sorted by size, so the lines of a band are contiguous.
    """
    lines = texts.mapInArrow(
        _split_lines, "id long, variant long, line_no int, size long, text string"
    )
    # Known duplicates need not be co-located, so distribute them by position.
    digest = expr("if(text IS NULL, xxhash64(id, variant, line_no), xxhash64(text))")
    dedup_window = Window.partitionBy("size", "digest").orderBy(*KEY_COLUMNS, "line_no")
    flags = {"copied": col("text").isNull() | (rank().over(dedup_window) > 1)}
    flags["leads"] = row_number().over(dedup_window) == 1
    ranked = (
        lines.withColumn("digest", digest).withColumns(flags).where("copied OR leads")
    )
    lines = ranked.selectExpr(
        *KEY_COLUMNS, "line_no", "size", "copied", "if(copied, NULL, text) AS text"
    )
    extra_columns = {
        "line": monotonically_increasing_id(),
        "bytes": octet_length("text"),
    }
    return lines.sortWithinPartitions("size").withColumns(extra_columns)


def _split_lines(batches: Batches) -> Batches:
    """Yield the lines that contain a word, with a null ``text`` for duplicates within a batch."""
    for batch in batches:
        split = pc.split_pattern(batch["text"], "\n")
        lines = split.flatten()
        counts = split.value_lengths().to_numpy()
        word_line_idx = np.flatnonzero(pc.match_substring_regex(lines, WORD_PATTERN))
        rows = np.repeat(np.arange(len(batch)), counts)[word_line_idx]
        line_numbers = concat_ranges(np.zeros_like(counts), counts)[
            word_line_idx
        ].astype(np.int32)
        positions = [
            *[batch[name].to_numpy()[rows] for name in KEY_COLUMNS],
            line_numbers,
        ]
        codes = pc.dictionary_encode(lines).indices.to_numpy()[word_line_idx]
        order = np.lexsort([*positions[::-1], codes])
        # Repeated input rows produce the same positions, so deduplicate them.
        order = order[
            np.any(
                [is_run_start(column[order]) for column in (codes, *positions)], axis=0
            )
        ]
        texts = lines.take(
            pa.array(word_line_idx[order], mask=~is_run_start(codes[order]))
        )
        columns = [
            *[column[order] for column in positions],
            pc.utf8_length(texts).cast("int64"),
            texts,
        ]
        table = pa.table(columns, [*KEY_COLUMNS, "line_no", "size", "text"])
        yield from table.to_batches(_LINE_BATCH_SIZE)


def _find_segment_collisions(
    lines: DataFrame,
    tolerance: EditTolerance,
    passes: list[list[_LengthBand]],
    scratch: _ScratchStore,
) -> DataFrame:
    """Return the pairs of lines that share enough segments, and the lines of each hot segment."""
    results = []
    for pass_idx, bands in enumerate(passes or [[]]):
        size_filter = (
            f"size BETWEEN {bands[0].shortest} AND {bands[-1].most}"
            if bands
            else "false"
        )
        pass_lines = lines.where(size_filter).select("line", "text", "size")
        collisions = find_key_collisions(
            pass_lines,
            partial(_build_segment_keys, tolerance, bands),
            scratch.text_bytes,
        )
        results.append(scratch.store(collisions).withColumn("turn", lit(pass_idx)))
    return union_by_name(*results)


def _build_candidate_blocks(collisions: DataFrame) -> DataFrame:
    """Return each ``line`` with the ``key`` and size of every candidate block it belongs to.

    Each pair forms its own block. Near-duplicates share most of their segments, so blocks with
    identical members are deduplicated.
    """
    pairs = collisions.where("NOT crowded")
    pairs = pairs.selectExpr(
        "least(line, other) AS a", "greatest(line, other) AS b"
    ).distinct()
    pair_blocks = pairs.selectExpr(
        "xxhash64(a, b) AS key", "explode(array(a, b)) AS line", "2L n_lines"
    )
    large_blocks = collisions.where("crowded").selectExpr(
        "xxhash64(turn, other) AS key", "line", "weight"
    )
    block_stats = large_blocks.groupBy("key").agg(
        F.max("weight").alias("weight"),
        F.count("*").alias("n_lines"),
        bit_xor(xxhash64("line")).alias("lines"),
    )
    distinct_blocks = block_stats.where("weight > 0 AND n_lines > 1").groupBy(
        "lines", "n_lines"
    )
    distinct_blocks = distinct_blocks.agg(F.min("key").alias("key")).drop("lines")
    return union_by_name(
        pair_blocks,
        lookup_join(large_blocks.drop("weight"), distinct_blocks, ["key"], "inner"),
    )


def _with_texts(
    blocks: DataFrame, lines: DataFrame, scratch: _ScratchStore
) -> DataFrame:
    """Return each ``line`` in the blocks with its ``first`` position, ``text``, ``size`` and ``sketch``."""
    lines = lines.select("line", "first", "text", "size")
    schema = f"{lines.schema.toDDL()}, sketch binary"
    return scratch.pick(
        lines, blocks, lambda df: df.mapInArrow(_add_count_sketches, schema)
    )


def _find_near_duplicate_lines(
    blocks: DataFrame,
    members: DataFrame,
    tolerance: EditTolerance,
    cell_rows: int,
    scratch: _ScratchStore,
) -> DataFrame:
    """Return the lines that are near-duplicates of an earlier line in one of their blocks.

    Comparing each line with one neighbour resolves most near-duplicates and links them into clusters.
    Only unresolved lines then probe their own cluster and the clusters of their other candidates.
    """
    comparisons = _compare_nearest_neighbours(
        blocks, members, tolerance, cell_rows, scratch
    )
    clusters = find_connected_components(
        comparisons.where("close OR akin").selectExpr("line AS a", "other AS b")
    )
    lines = members.join(clusters.toDF("line", "family"), "line", "left")
    lines = lines.join(comparisons, "line", "left").selectExpr(
        *members.drop("text").columns,
        "family IS NOT NULL AS has_kin",
        "nvl(family, line) AS family",
        "close IS NOT TRUE AS unsettled",
    )
    lines = scratch.store(lines)

    def find_candidates(subset: DataFrame, store: Callable) -> DataFrame:
        cells = _cells(subset, lines, members, tolerance, cell_rows, store).join(
            lines, "line"
        )
        cells = cells.withColumn("probes", expr("probes AND unsettled"))
        find_clusters = partial(_find_candidate_clusters, tolerance)
        return (
            _in_order(cells, "family")
            .mapInArrow(find_clusters, "line long, family long")
            .distinct()
        )

    candidates = scratch.in_turns(
        blocks, "key", blocks.count() * _SKETCHED_ROW_BYTES, find_candidates
    )
    candidates = union_by_name(
        candidates, lines.where("has_kin AND unsettled").select("line", "family")
    )
    matches = _match_within_clusters(
        candidates, lines, members, tolerance, cell_rows, scratch
    )
    return union_by_name(comparisons.where("close").select("line"), matches).distinct()


def _compare_nearest_neighbours(
    blocks: DataFrame,
    members: DataFrame,
    tolerance: EditTolerance,
    cell_rows: int,
    scratch: _ScratchStore,
) -> DataFrame:
    """Compare each ``line`` with its best candidate ``other``, returning ``close`` and ``akin`` flags.

    A line with many variants is in many blocks with mostly the same neighbours, so only two are
    searched: the smallest has its nearest neighbours, and the largest connects the cluster.
    """
    large_blocks = blocks.where(col("n_lines") > _NEIGHBOURS)
    by_size = struct("n_lines", "key")
    min_max_keys = array(F.min(by_size)["key"], F.max(by_size)["key"]).alias("ends")
    keys_by_line = scratch.store(large_blocks.groupBy("line").agg(min_max_keys))
    selected_blocks = scratch.store(
        semi_join(
            large_blocks, keys_by_line.selectExpr("explode(ends) AS key"), ["key"]
        )
    )
    salt = pmod("line", ceil(col("n_lines") / cell_rows))
    is_probe = array_contains("ends", col("key"))
    cell_columns = {
        "cell": xxhash64("key", salt),
        "indexed": lit(True),
        "probes": is_probe,
    }

    def select_nearest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("line").agg(
            expr("min_by(other, gap) other"), expr("min(gap) gap")
        )

    def find_candidates(subset: DataFrame, _: Callable) -> DataFrame:
        cells = _in_order(
            subset.join(keys_by_line, "line")
            .withColumns(cell_columns)
            .join(members, "line")
        )
        find_neighbours = partial(_find_nearest_neighbours, tolerance)
        return select_nearest(
            cells.mapInArrow(find_neighbours, "line long, other long, gap long")
        )

    pairs = scratch.in_turns(
        selected_blocks,
        "key",
        selected_blocks.count() * _SKETCHED_ROW_BYTES,
        find_candidates,
    )
    pairs = scratch.store(select_nearest(pairs).drop("gap"))
    texts = scratch.pick(
        members, pairs.selectExpr("explode(array(line, other)) AS line")
    )
    for side in ("other", "line"):
        pairs = lookup_join(
            pairs,
            texts.select("line", "text").toDF(side, f"of_{side}"),
            [side],
            "inner",
        )
    schema = "line long, other long, close boolean, akin boolean"
    return scratch.store(pairs.mapInArrow(partial(_compare_pairs, tolerance), schema))


def _match_within_clusters(
    candidates: DataFrame,
    lines: DataFrame,
    members: DataFrame,
    tolerance: EditTolerance,
    cell_rows: int,
    scratch: _ScratchStore,
) -> DataFrame:
    """Return each ``line`` that matches an earlier line in one of its candidate clusters."""
    cluster_lines = semi_join(lines, candidates, ["family"])
    rows = union_by_name(
        cluster_lines.selectExpr(
            "family AS key", "line", "true AS indexed", "false AS probes"
        ),
        candidates.selectExpr(
            "family AS key", "line", "false AS indexed", "true AS probes"
        ),
    )
    role_flags = [F.max(role).alias(role) for role in ("indexed", "probes")]
    rows = scratch.store(rows.groupBy("key", "line").agg(*role_flags))
    cells = scratch.store(_split_blocks_into_cells(rows, cell_rows))
    texts = scratch.pick(members, rows)

    def compare(subset: DataFrame, _: Callable) -> DataFrame:
        cells_with_text = _in_order(
            lookup_join(subset, texts, ["line"], "inner"), "text"
        )
        return cells_with_text.mapInArrow(
            partial(_compare_cells, tolerance), "line long"
        )

    shuffle_bytes = _sum_expr(
        cells.groupBy("line").count().join(texts, "line"), "count * size"
    )
    return scratch.in_turns(cells, "cell", shuffle_bytes, compare)


def _sum_expr(rows: DataFrame, amount: str) -> int:
    return rows.selectExpr(f"nvl(sum({amount}), 0)").first()[0]


def _split_blocks_into_cells(rows: DataFrame, cell_rows: int) -> DataFrame:
    """Split blocks into cells, skipping those that cannot pair a probing line with an indexed one."""
    block_stats = rows.groupBy("key").agg(
        F.count("*").alias("n_rows"),
        count_if("indexed").alias("n_indexed"),
        count_if("probes").alias("n_probing"),
    )
    block_stats = block_stats.where("n_rows > 1 AND n_indexed > 0 AND n_probing > 0")
    cells = replicate_to_cells(
        lookup_join(rows, block_stats, ["key"], "inner"), "key", "line", cell_rows
    )
    return cells.select("cell", "line", "indexed", "probes")


def _cells(
    blocks: DataFrame,
    lines: DataFrame,
    members: DataFrame,
    tolerance: EditTolerance,
    cell_rows: int,
    store: Callable,
) -> DataFrame:
    """Return one row per line and ``cell`` in which it is compared with lines of other clusters."""
    is_large = col("n_lines") > min(cell_rows, _SMALL_BLOCK_SIZE)
    cells = []
    if not blocks.where(is_large).isEmpty():
        line_roles = lines.selectExpr(
            "line", "size", "family", "true AS indexed", "unsettled AS probes"
        )
        large_blocks = store(blocks.where(is_large).join(line_roles, "line"))
        # Subdividing a hot block replicates a line several times per edit, so it must beat tiling.
        num_clusters = count_if(expr("probes AND family = line"))
        is_hot = (
            num_clusters > cell_rows * F.max(_allowed_edits(tolerance)).cast("long")
        ).alias("is_crowd")
        hot_keys = store(large_blocks.groupBy("key").agg(is_hot).where("is_crowd"))
        if not hot_keys.isEmpty():
            in_hot_block = col("is_crowd").isNotNull()
            blocks = store(
                _drop_subsumed_blocks(
                    store(lookup_join(blocks, hot_keys, ["key"])), in_hot_block
                )
            )
            hot_lines = members.join(blocks.where(in_hot_block), "line", "semi")
            signatures = store(_build_signatures(hot_lines, tolerance))
            sub_blocks = (
                blocks.where(in_hot_block)
                .join(line_roles, "line")
                .join(signatures, "line")
            )
            sub_blocks = sub_blocks.selectExpr(
                "xxhash64(key, mark) AS key", "line", "indexed", "probes"
            )
            cells.append(_split_blocks_into_cells(store(sub_blocks), cell_rows))
            large_blocks = store(
                blocks.where(is_large & ~in_hot_block).join(line_roles, "line")
            )
        cells.append(
            _split_blocks_into_cells(
                store(
                    _exclude_main_cluster_pairs(
                        _merge_blocks_by_cluster(large_blocks, store)
                    )
                ),
                cell_rows,
            )
        )
    single_cell_exprs = ("key AS cell", "line", "true AS indexed", "true AS probes")
    return union_by_name(blocks.where(~is_large).selectExpr(*single_cell_exprs), *cells)


def _merge_blocks_by_cluster(rows: DataFrame, store: Callable) -> DataFrame:
    """Return the blocks that span several clusters, each with its largest cluster as ``main``.

    A large cluster is paired with mostly the same outside lines in all its blocks, so those blocks
    are merged whenever that yields fewer pairs.
    """
    cluster_sizes = rows.groupBy("key", "family").count().groupBy("key")
    main_cluster = F.max(struct("count", "family"))["family"].alias("main")
    num_pairs = expr("double(sum(count)) * (sum(count) - max(count)) AS pairs")
    mixed_blocks = store(cluster_sizes.agg(main_cluster, num_pairs).where("pairs > 0"))
    num_other_lines = approx_count_distinct(
        expr("if(family != main, line, NULL)")
    ).cast("double")
    merged_costs = lookup_join(rows, mixed_blocks, ["key"], "inner").groupBy("main")
    merged_costs = merged_costs.agg(
        (approx_count_distinct("line") * num_other_lines).alias("together")
    )
    costs = (
        mixed_blocks.groupBy("main")
        .agg(F.sum("pairs").alias("apart"))
        .join(merged_costs, "main")
    )
    key_mapping = lookup_join(mixed_blocks, costs, ["main"], "inner")
    key_mapping = store(
        key_mapping.selectExpr("key", "main", "if(together < apart, main, key) AS home")
    )
    mapped_rows = lookup_join(rows, key_mapping, ["key"], "inner")
    return mapped_rows.selectExpr(
        "home AS key", "line", "family", "main", "probes"
    ).distinct()


def _exclude_main_cluster_pairs(rows: DataFrame) -> DataFrame:
    """Split each block into two that cover all its pairs except those within its ``main`` cluster."""
    split_expr = """inline(array(
        struct(xxhash64(key, 0) AS key, true AS indexed, probes AND family != main AS probes),
        struct(xxhash64(key, 1) AS key, family != main AS indexed,
            probes AND family = main AS probes)))"""
    return rows.selectExpr("line", split_expr).where("indexed OR probes")


def _drop_subsumed_blocks(rows: DataFrame, in_hot_block: Column) -> DataFrame:
    """Drop blocks whose lines all have the same largest hot block, which already covers their pairs."""
    largest_blocks = rows.where(in_hot_block).groupBy("line")
    largest_blocks = largest_blocks.agg(
        F.max(struct("n_lines", "key"))["key"].alias("home")
    )
    mapped_rows = rows.join(largest_blocks, "line", "left").selectExpr(
        "key", "nvl(home, key) AS home"
    )
    is_subsumed = expr("min(home) = max(home) AND min(home) != key").alias("is_inner")
    return lookup_join(
        rows,
        mapped_rows.groupBy("key").agg(is_subsumed).where("is_inner"),
        ["key"],
        "anti",
    )


def _allowed_edits(tolerance: EditTolerance) -> Column:
    return expr(
        f"int(least(size DIV {tolerance.characters_per_edit}, {tolerance.max_edits}))"
    )


def _build_signatures(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return signatures for each ``line``, such that any two near-duplicates share at least one."""
    edits = _allowed_edits(tolerance)
    size_threshold = (_SMALL_EDIT_LIMIT + 1) * tolerance.characters_per_edit
    # A line just above the threshold can match one below it.
    short_lines = lines.where(col("size") < size_threshold + _SMALL_EDIT_LIMIT)
    return union_by_name(
        _rare_ngram_signatures(
            short_lines,
            F.least(edits, lit(_SMALL_EDIT_LIMIT)),
            characters=2,
            together=3,
        ),
        _rare_ngram_signatures(
            lines.where(col("size") >= size_threshold), edits, characters=4, together=1
        ),
    )


def _rare_ngram_signatures(
    lines: DataFrame, edits: Column, characters: int, together: int
) -> DataFrame:
    """Hash every combination of ``together`` of a line's rarest n-grams into a signature (``mark``).

    Each line uses ``together`` more n-grams than its edits can destroy. The same number of padding
    n-grams is added to every line, so that even very short lines have enough in common.
    """
    ngrams = regexp_extract_all("text", lit(f"(?s)(?=(.{{{characters}}}))."))
    ngrams = array_union(ngrams, lit(["\n" * i for i in range(together)]))
    prefix_length = (characters * edits + together).alias("wanted")
    line_ngrams = lines.select("line", prefix_length, explode(ngrams).alias("gram"))
    counts_by_line = lookup_join(
        line_ngrams, line_ngrams.groupBy("gram").count(), ["gram"]
    ).groupBy("line", "wanted")
    ranked = counts_by_line.agg(
        sort_array(collect_list(struct("count", "gram"))).alias("ranked")
    )
    signatures = ranked.selectExpr(
        "line", "ranked.gram AS grams", "wanted", "0L AS mark", "-1 AS place"
    )
    for remaining in range(together, 0, -1):
        positions = expr(
            f"sequence(place + 1, least(wanted, size(grams)) - {remaining})"
        )
        signatures = signatures.withColumn("place", explode(positions))
        signatures = signatures.withColumn("mark", expr("xxhash64(mark, grams[place])"))
    return signatures.select("line", "mark")


def _in_order(cells: DataFrame, *more: str) -> DataFrame:
    """Repartition by cell and sort each cell's rows with the earliest line first."""
    return (
        cells.select(
            "cell", "first", "line", "size", "sketch", "indexed", "probes", *more
        )
        .repartition("cell")
        .sortWithinPartitions("cell", "first")
        .drop("first")
    )


def _flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, with each text's start offset and length."""
    strings = texts.to_pylist()
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return _to_code_points("".join(strings)), np.cumsum(lengths) - lengths, lengths


def _build_segment_keys(
    tolerance: EditTolerance, bands: list[_LengthBand], batch: pa.RecordBatch
) -> KeyArrays:
    """Return the index keys (flagged ``indexed``) and probe-only keys of each line."""
    chunks = [[np.empty(0, dtype) for dtype in _SEGMENT_DTYPES.values()]]
    sizes = batch["size"].to_numpy()
    allows_edits = tolerance.edits(sizes) > 0
    for band in bands:
        in_band = (sizes >= band.shortest) & (sizes <= band.most) & allows_edits
        if in_band.any():
            chunks.extend(_band_keys(tolerance, band, batch.filter(in_band)))
    keys = dict(
        zip(
            _SEGMENT_DTYPES, map(np.concatenate, zip(*chunks, strict=True)), strict=True
        )
    )
    return keys | {"indexed": keys["weight"] > 0}


def _band_keys(
    tolerance: EditTolerance, band: _LengthBand, batch: pa.RecordBatch
) -> Iterator[tuple]:
    chars, starts, lengths = _flatten_code_points(batch["text"])
    # Keys only generate candidates, so one byte per character is enough. Eight are read at a time.
    chars = np.pad(chars.astype(np.uint8), (0, 8))
    lines = batch["line"].to_numpy()
    ngram_length, offsets = _minimizers(chars, band.window)
    packed_chars = np.ndarray(len(chars) - 7, "<u8", chars, strides=(1,)).copy()

    def hash_keys(ngram_starts: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        hashes = (buckets + (band.least << 32)).view(np.uint64) * HASH_MULTIPLIER
        for byte_offset in range(0, ngram_length, 8):
            chunk = packed_chars[byte_offset:].take(ngram_starts)
            chunk &= (1 << 8 * min(ngram_length - byte_offset, 8)) - 1
            hashes += chunk
            hashes ^= hashes >> 32
            hashes *= HASH_MULTIPLIER
        return hashes

    num_segments = tolerance.edits(lengths) + band.intact
    rows = np.repeat(np.arange(len(batch)), num_segments)
    segment_no = concat_ranges(np.zeros_like(num_segments), num_segments)
    line_length = lengths[rows]
    num_segments = num_segments[rows]
    position = line_length * segment_no // num_segments
    position += offsets[starts[rows] + position]
    # For each segment in excess of the edit count, some segment n is intact with at most n edits
    # before it and at most one per later segment after it. This bounds its shift from both ends.
    indexed_starts = starts[rows] + position
    segments_after = num_segments - 1 - segment_no
    min_shift = np.maximum(
        -segment_no, np.maximum(band.least - line_length, 0) - segments_after
    )
    max_shift = np.minimum(segment_no, band.most - line_length + segments_after)
    first_bucket = (position + min_shift) // band.zone
    num_buckets = np.maximum((position + max_shift) // band.zone - first_bucket + 1, 0)
    probe_bucket = np.where(line_length >= band.least, position // band.zone, -1)
    segment_idx = np.repeat(np.arange(len(num_buckets)), num_buckets)
    buckets = (first_bucket - np.cumsum(num_buckets) + num_buckets)[
        segment_idx
    ] + np.arange(len(segment_idx))
    weights = np.full(len(segment_idx), FULL_WEIGHT // band.intact, np.uint8)
    yield hash_keys(indexed_starts[segment_idx], buckets), lines[rows][
        segment_idx
    ], weights, buckets == probe_bucket[segment_idx]

    num_windows = np.where(lengths >= band.least, lengths - band.window + 1, 0)
    # Consecutive windows usually share a minimizer.
    is_new_minimizer = np.r_[True, offsets[1:] + 1 != offsets[:-1]]
    is_new_minimizer[starts] = True
    run_lengths = np.column_stack([num_windows, lengths - num_windows]).ravel()
    is_probe = np.repeat(np.tile([True, False], len(batch)), run_lengths)[
        : len(is_new_minimizer)
    ]
    probe_starts = np.flatnonzero(is_probe & is_new_minimizer[: len(is_probe)])
    probe_starts += offsets[probe_starts]
    is_unindexed = np.ones(len(chars), bool)
    is_unindexed[indexed_starts] = False
    probe_starts = probe_starts.compress(is_unindexed[probe_starts])
    num_probes = np.diff(
        np.searchsorted(probe_starts, starts), append=len(probe_starts)
    )
    buckets, weights = (
        probe_starts - np.repeat(starts, num_probes)
    ) // band.zone, np.zeros(len(probe_starts), np.uint8)
    yield hash_keys(probe_starts, buckets), np.repeat(
        lines, num_probes
    ), weights, np.ones(len(probe_starts), bool)


def _minimizers(chars: np.ndarray, window: int) -> tuple[int, np.ndarray]:
    """Return the minimizer n-gram length and the minimizer's offset within each ``window``.

    The offset is the position of the lowest-hashing 4-gram, modulo the window's n-gram count. Adjacent
    windows agree on it more often than on their smallest n-gram (Groot Koerkamp and Pibiri, 2024).
    """
    num_ngrams = min((window - 3) // 3, 256 // 3)
    if num_ngrams < 2:
        return window, np.zeros(len(chars), np.uint8)
    min_hashes = (
        np.ndarray(len(chars) - 3, "<u4", chars, strides=(1,)) * _HASH_MULTIPLIER_32
    )
    # The lowest byte holds the offset of the 4-gram, so ties resolve to the leftmost one.
    min_hashes &= 0xFFFFFF00
    covered = 1
    while step := min(covered, 3 * num_ngrams - covered):
        shifted = min_hashes[step:] + step
        min_hashes = np.minimum(shifted, min_hashes[:-step], out=shifted)
        covered = covered + step
    positions = min_hashes.astype(np.uint8)
    return window - num_ngrams + 1, positions - positions // num_ngrams * num_ngrams


def _add_count_sketches(batches: Batches) -> Batches:
    """Append a ``sketch`` column with each line's binned character counts, modulo 256."""
    for batch in split_batches(batches):
        chars, _, lengths = _flatten_code_points(batch["text"])
        bins = np.repeat(np.arange(len(batch)) * _SKETCH_BINS, lengths)
        bins += chars % _SKETCH_BINS
        counts = np.bincount(bins, minlength=len(batch) * _SKETCH_BINS).astype(np.uint8)
        sketches = pa.array(counts.view(f"V{_SKETCH_BINS}").tolist(), pa.binary())
        yield batch.append_column("sketch", sketches)


def _iter_candidate_pairs(
    rows: pa.RecordBatch,
    tolerance: EditTolerance,
    label_col: str,
    reach: int | None = None,
) -> Iterator[np.ndarray]:
    """Yield arrays of (later row, earlier row, gap) for the candidate pairs within each cell.

    Paired rows differ in ``label_col`` and are at most ``reach`` rows apart. The gap sums their
    differences in length and character counts, which one edit changes by at most two in total.
    """
    cell_ids, labels, sizes = (
        rows[name].to_numpy() for name in ("cell", label_col, "size")
    )
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.int8)
    sketches = sketches.reshape(-1, _SKETCH_BINS)
    edits = tolerance.edits(sizes)
    is_indexed = np.array(rows["indexed"])
    is_cell_start = is_run_start(cell_ids)
    probe_idx = np.flatnonzero(rows["probes"])
    for lag in islice(count(1), reach):
        probe_idx = probe_idx[~is_cell_start[probe_idx - lag + 1]]
        if not len(probe_idx):
            break
        later = probe_idx[
            is_indexed[probe_idx - lag] & (labels[probe_idx] != labels[probe_idx - lag])
        ]
        gap = np.abs(sizes[later] - sizes[later - lag])
        limit = np.minimum(edits[later], edits[later - lag])
        within_limit = np.flatnonzero(gap <= limit)
        later = later[within_limit]
        gap = gap[within_limit]
        limit = limit[within_limit]
        count_diffs = sketches.take(later, 0) - sketches.take(later - lag, 0)
        gap += np.abs(count_diffs).view(np.uint8).sum(1, np.uint16)
        if (is_candidate := gap <= 2 * limit).any():
            yield np.column_stack(
                [later[is_candidate], later[is_candidate] - lag, gap[is_candidate]]
            )


def _find_nearest_neighbours(tolerance: EditTolerance, batches: Batches) -> Batches:
    for rows in rebatch_by_key(batches, "cell", _SKETCH_BATCH_SIZE):
        if candidates := list(
            _iter_candidate_pairs(rows, tolerance, "line", _NEIGHBOURS)
        ):
            line_ids, (later, earlier, gap) = (
                rows["line"].to_numpy(),
                np.concatenate(candidates).T,
            )
            order = np.lexsort([gap, line_ids[later]])
            nearest = order[is_run_start(line_ids[later[order]])]
            columns = [
                line_ids[later[nearest]],
                line_ids[earlier[nearest]],
                gap[nearest],
            ]
            yield pa.record_batch(columns, ["line", "other", "gap"])


def _find_candidate_clusters(tolerance: EditTolerance, batches: Batches) -> Batches:
    for rows in rebatch_by_key(batches, "cell", _SKETCH_BATCH_SIZE):
        line_ids, line_codes = np.unique(rows["line"].to_numpy(), return_inverse=True)
        cluster_ids, cluster_codes = np.unique(
            rows["family"].to_numpy(), return_inverse=True
        )
        candidates = _iter_candidate_pairs(rows, tolerance, "family")
        pair_codes = (
            line_codes[pairs[:, 0]] * len(cluster_ids) + cluster_codes[pairs[:, 1]]
            for pairs in candidates
        )
        for chunk in buffer_arrays(pair_codes, _BUFFERED_PAIRS):
            line_idx, cluster_idx = np.divmod(np.unique(chunk), len(cluster_ids))
            yield pa.record_batch(
                {"line": line_ids[line_idx], "family": cluster_ids[cluster_idx]}
            )


def _compare_cells(tolerance: EditTolerance, batches: Batches) -> Batches:
    for rows in rebatch_by_key(batches, "cell", _TEXT_BATCH_SIZE):
        texts = rows["text"].to_pylist()
        is_duplicate = np.zeros(len(rows), bool)
        for pairs in buffer_arrays(
            _iter_candidate_pairs(rows, tolerance, "line"), _BUFFERED_PAIRS
        ):
            _mark_near_duplicates(
                texts, pairs[np.argsort(pairs[:, 2]), :2], tolerance, is_duplicate
            )
        yield rows.select(["line"]).filter(is_duplicate)


def _compare_pairs(tolerance: EditTolerance, batches: Batches) -> Batches:
    for batch in batches:
        line_texts = batch["of_line"].to_pylist()
        other_texts = batch["of_other"].to_pylist()
        is_duplicate = np.zeros(len(batch), bool)
        _mark_near_duplicates(
            line_texts + other_texts,
            np.arange(2 * len(batch)).reshape(2, -1).T,
            tolerance,
            is_duplicate,
        )
        is_similar = pa.array(
            map(_is_roughly_similar, line_texts, other_texts), pa.bool_()
        )
        columns = [batch["line"], batch["other"], is_duplicate, is_similar]
        yield pa.record_batch(columns, ["line", "other", "close", "akin"])


def _is_roughly_similar(one: str, other: str) -> bool:
    """Check if ``other`` contains at least half the sampled substrings of ``one``. Only affects clustering."""
    samples = [
        one[start : start + 10] for start in range(0, len(one), len(one) // 16 + 1)
    ]
    return 2 * sum(sample in other for sample in samples) >= len(samples)


def _mark_near_duplicates(
    texts: list[str],
    pairs: np.ndarray,
    tolerance: EditTolerance,
    is_duplicate: np.ndarray,
) -> None:
    """Set ``is_duplicate`` for the first text of each matching pair, and skip its remaining pairs."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    is_short = (tolerance.edits(lengths) < _WORD_BITS) & (
        lengths <= _MAX_VECTORIZED_LENGTH
    )
    chars = _compact_alphabet(_to_code_points("".join(compress(texts, is_short))))
    starts = np.cumsum(lengths * is_short) - lengths
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        chunk = pairs[start : start + _PAIR_BATCH_SIZE]
        chunk = chunk[~is_duplicate[chunk[:, 0]]]
        limits = tolerance.edits(lengths[chunk].min(1))
        vectorizable = is_short[chunk].all(1)
        short_pairs = chunk[vectorizable].T
        longer_first = np.where(
            lengths[short_pairs[0]] >= lengths[short_pairs[1]],
            short_pairs,
            short_pairs[::-1],
        )
        is_match = _within_edit_distance_bit_parallel(
            chars, starts[longer_first], lengths[longer_first], limits[vectorizable]
        )
        is_duplicate[short_pairs[0, is_match]] = True
        for (left, right), limit in zip(
            chunk[~vectorizable].tolist(), limits[~vectorizable].tolist(), strict=True
        ):
            if not is_duplicate[left]:
                is_duplicate[left] = within_edit_distance(
                    _to_code_points(texts[left]), _to_code_points(texts[right]), limit
                )


def _compact_alphabet(chars: np.ndarray) -> np.ndarray:
    """Dictionary-encode the characters using the smallest dtype that keeps them distinct."""
    codes = np.cumsum(np.bincount(chars, minlength=1) > 0)
    return codes.astype(np.min_scalar_type(codes[-1])).take(chars)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
