"""An exact Jaccard join of word shingles, and the groups of near copies that it connects.

Candidates come from R-trees of count vectors (:mod:`cupel.llm.count_tree`). One tree over the
corpus would fit no task, so exact filters first decide which sets have to share one:

1. Documents with the same set of shingles are one set from the start.
2. A set with too many shingles of its own can resemble nothing. That settles most of a corpus.
3. Shingles with the same holders form a *block*. Two similar sets must meet in one of the blocks
   that hold their rarest shingles, and each block is searched by a tree.

The pairs that survive the trees are verified on their shingles. The join lists them all. Groups
need far fewer: each set first looks for a single partner, and then for more and more outside the
component that it has joined by then, until none is left. So a million near copies cost about a
million comparisons, and yet no link is missed that would join two components.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm.batches import (
    Batches,
    rows_to_batch,
    is_run_start,
    iter_rows,
    split_batches,
    rebatch_by_key,
)
from cupel.llm.census import find_duplicate_key_records
from cupel.llm.count_tree import Boxes, CountTree
from cupel.llm.documents import (
    KEY_COLUMNS,
    NULL_ID_SENTINEL,
    annotate,
    select_keyed_texts,
)
from cupel.llm.spreading import replicate_to_cells
from cupel.llm.words import split_exact_words, ngram_hashes
from cupel.operators.graph import find_connected_components
from cupel.operators.joins import lookup_join, union_by_name
from cupel.operators.skew import find_hot_keys, salted_lookup_join
from cupel.settings import MAX_BROADCAST_KEYS
from cupel.sources.scratch import materialize, temporary_tables

_DIGEST_COLUMNS = ["digest", "digest_rest"]
_PROFILE_SCHEMA = pa.schema(
    dict.fromkeys([*KEY_COLUMNS, *_DIGEST_COLUMNS, "size", "n_witnesses"], pa.int64())
)
_SIGNATURE_DTYPE = np.dtype([("key", "<i8"), ("digest", "<i8")])
_POINT_SCHEMA = pa.schema(
    {
        "set_no": pa.int64(),
        "size": pa.int64(),
        "counts": pa.binary(),
        "blocks": pa.list_(pa.struct({"block": pa.int64(), "reach": pa.int64()})),
    }
)

_COUNT_VECTOR_SIZE = 256
_TREE_POINTS = 4096
# Each sweep lets a set name this many times as many partners as the one before.
_CANDIDATE_LIMIT_GROWTH = 16
_UNLIMITED_CANDIDATES = 1 << 62


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents link if they share ``percent`` of all their runs of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and percent lies from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The distinct shingle hashes of each text, in rising order."""
        words = split_exact_words(pc.ascii_lower(texts))
        shingles = ngram_hashes(words.hashes, self.shingle_words).view(np.int64)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.shingle_words:
                yield ngram_hashes(words.hashes[start:end], max(end - start, 1)).view(
                    np.int64
                )
            else:
                ordered = np.sort(shingles[start : end - self.shingle_words + 1])
                yield ordered[is_run_start(ordered)]

    def witnesses(self, shingles: np.ndarray) -> np.ndarray:
        """The shingles that are looked up to prove a set alone: well more than a partner may lack.

        They are chosen by their hash, so a witness of one set is a witness of all that hold it.
        """
        return shingles[(shingles & 0xFFFF) < 0x10000 * (100 - self.percent) // 60]


class SimilarityJoinResult(NamedTuple):
    """The result of :func:`join_similar_documents`."""

    members: DataFrame
    links: DataFrame


def join_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    cell_rows: int = 1000,
) -> SimilarityJoinResult:
    """Find every pair of similar documents, without listing the pairs of mere copies.

    Documents with the same shingles are a class, named by its least id. ``members`` are the
    documents with their ``class_id``, ``n_shingles``, and the number of other rows that they
    resemble, ``n_links``. ``links`` has a row for each two similar classes: ``class_a``, the later
    ``class_b``, the ``n_shared`` shingles and their ``jaccard`` share of all.

    Odd rows are treated as in :func:`group_similar_documents`; a text without words is a class of
    its own and has no links. The links of n different texts that are all alike number n(n - 1) / 2,
    so use that function where only the groups are wanted.
    """
    with temporary_tables() as store:
        profiles, sets, shingles = _deduplicate_shingle_sets(docs, similarity, store)
        pairs = store(
            _find_all_similar_pairs(shingles, similarity.percent, cell_rows, store)
        )
        for end in ("a", "b"):
            named = sets.select("set_no", struct("first", "rows", "size")).toDF(
                end, f"of_{end}"
            )
            pairs = lookup_join(pairs, named, [end], "inner")
        pairs = materialize(pairs)

        reached = union_by_name(
            sets.selectExpr("set_no", "rows - 1 AS n_links"),
            pairs.selectExpr("a AS set_no", "of_b.rows AS n_links"),
            pairs.selectExpr("b AS set_no", "of_a.rows AS n_links"),
        )
        degrees = reached.groupBy("set_no").agg(F.sum("n_links").alias("n_links"))
        classes = sets.join(degrees, "set_no").select(
            *_DIGEST_COLUMNS, "first", "n_links"
        )
        findings = materialize(lookup_join(profiles, classes, _DIGEST_COLUMNS))

    results = {
        "class_id": f"nullif(nvl(first.id, id), {NULL_ID_SENTINEL})",
        "n_shingles": "size",
        "n_links": "nvl(n_links, 0)",
    }
    links = pairs.selectExpr(
        f"nullif(least(of_a.first.id, of_b.first.id), {NULL_ID_SENTINEL}) AS class_a",
        f"nullif(greatest(of_a.first.id, of_b.first.id), {NULL_ID_SENTINEL}) AS class_b",
        "n_shared",
        "n_shared / (of_a.size + of_b.size - n_shared) AS jaccard",
    )
    return SimilarityJoinResult(annotate(docs, findings, results), links)


def group_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    cell_rows: int = 1000,
) -> DataFrame:
    """Give each document its ``component_id``: the least id that a chain of links reaches.

    Letters A to Z are lower-cased, and a text that is shorter than a shingle is one shingle. Also
    returns ``n_shingles``, the ``component_size`` in rows, and ``is_first``, which is true for
    exactly one row of each component, that with the least id.

    A null text or one without words links with nothing. A pair right at the threshold links.
    Repeated rows are one document, of which only one row is first; see :mod:`cupel.llm.documents`
    for null ids and clashing names. No documents give no rows. A block of more than ``cell_rows``
    sets is searched in several tasks, which changes no result.
    """
    with temporary_tables() as store:
        profiles, sets, shingles = _deduplicate_shingle_sets(docs, similarity, store)
        labelled = _with_component(
            sets, _link(shingles, similarity.percent, cell_rows, store)
        )
        groups = labelled.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("rows").alias("rows")
        )
        by_set = lookup_join(
            labelled.select(*_DIGEST_COLUMNS, "component"), groups, ["component"]
        )
        findings = lookup_join(profiles, by_set, _DIGEST_COLUMNS).select(
            *KEY_COLUMNS,
            "size",
            "count",
            coalesce("first", struct(*KEY_COLUMNS)).alias("first"),
            coalesce("rows", "count").alias("rows"),
        )
        findings = materialize(findings)

    results = {
        "n_shingles": "size",
        "component_id": f"nullif(first.id, {NULL_ID_SENTINEL})",
        "component_size": "rows",
        "is_first": "first.id = id AND first.variant = variant AND repeat_no = 0",
    }
    return annotate(docs, findings, results, numbered=True)


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, store: Callable
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each document's digest; each distinct set; the shingles of those that may have a partner."""
    texts = select_keyed_texts(docs)
    profiles = texts.mapInArrow(
        partial(_compute_profiles, similarity), from_arrow_schema(_PROFILE_SCHEMA)
    )
    profiles = store(profiles.groupBy(*profiles.columns).count())
    sets = profiles.where("size > 0").groupBy(*_DIGEST_COLUMNS, "size", "n_witnesses")
    sets = sets.agg(
        F.min(struct(*KEY_COLUMNS)).alias("first"), F.sum("count").alias("rows")
    )
    sets = store(sets.withColumn("set_no", monotonically_increasing_id()))

    contenders = store(
        _prune_isolated_sets(sets, texts, similarity).select("first.*", "set_no")
    )
    if contenders.count() <= MAX_BROADCAST_KEYS.value(docs.sparkSession):
        contenders = broadcast(contenders)
    holders = texts.join(contenders, KEY_COLUMNS).dropDuplicates(["set_no"])
    listing = partial(_list_shingles, similarity)
    return (
        profiles,
        sets,
        store(holders.mapInArrow(listing, "set_no long, shingles array<long>")),
    )


def _prune_isolated_sets(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The sets that have few enough witnesses of their own to be similar to another."""
    shared = find_duplicate_key_records(
        texts, partial(_build_signature_records, similarity), _SIGNATURE_DTYPE
    )
    # A witness that is listed twice can only make a set seem less alone than it is.
    counted = sets.join(shared.groupBy("digest").count(), "digest", "left")
    own = expr("n_witnesses - nvl(count, 0)")
    return counted.where(100 * (col("size") - own) >= similarity.percent * col("size"))


def _link(
    shingles: DataFrame, percent: int, cell_rows: int, store: Callable
) -> DataFrame | None:
    """Each linked ``set_no`` with its ``component``, or None if no two sets are similar."""
    points = store(_points(shingles, percent))
    links = None
    labels = None
    placements = store(_assign_to_blocks(points, percent))
    for sweep in count():
        entries = _with_component(placements, labels)
        blocks = store(_find_unresolved_blocks(entries))
        if blocks.isEmpty():
            return labels
        members = _get_block_members(entries, blocks, points)
        cells = (
            _build_lead_cells(members, cell_rows)
            if sweep == 0
            else _build_all_pairs_cells(members, cell_rows)
        )
        found = store(
            _find_candidate_pairs(cells, percent, _CANDIDATE_LIMIT_GROWTH**sweep)
        )
        verified = store(_verified(found, shingles, percent).drop("n_shared"))
        if not verified.isEmpty():
            links = union_by_name(links, verified)
            labels = find_connected_components(links).toDF("set_no", "component")
        if sweep > 0 and found.where("stopped").isEmpty():
            return labels


def _find_all_similar_pairs(
    shingles: DataFrame, percent: int, cell_rows: int, store: Callable
) -> DataFrame:
    """Each two similar sets once, from a single sweep in which no set stops looking."""
    points = store(_points(shingles, percent))
    entries = _with_component(store(_assign_to_blocks(points, percent)), None)
    members = _get_block_members(
        entries, store(_find_unresolved_blocks(entries)), points
    )
    found = _find_candidate_pairs(
        _build_all_pairs_cells(members, cell_rows), percent, _UNLIMITED_CANDIDATES
    )
    # Two sets that meet in several blocks can stand in either order.
    pairs = found.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    return _verified(store(pairs), shingles, percent)


def _points(shingles: DataFrame, percent: int) -> DataFrame:
    """Each set's count vector, and the blocks in which it may meet a partner for the first time."""
    held = shingles.select("set_no", F.size("shingles").alias("size"), "shingles")
    held = held.select("set_no", "size", explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(
        F.count("*").alias("holders"), bit_xor(xxhash64("set_no")).alias("block")
    )
    per_set = lookup_join(held, shared.where("holders > 1"), ["shingle"], "inner")
    group = pmod("shingle", _COUNT_VECTOR_SIZE).cast("short").alias("group")
    return (
        per_set.select("set_no", "size", "holders", "block", group)
        .repartition("set_no")
        .sortWithinPartitions("set_no")
        .mapInArrow(
            partial(_build_index_points, percent), from_arrow_schema(_POINT_SCHEMA)
        )
    )


def _assign_to_blocks(points: DataFrame, percent: int) -> DataFrame:
    """Each set in each of its blocks, unless the box around that whole block rules it out.

    This is the root of the block's tree. It settles a template that many unlike documents share.
    """
    placed = points.select("set_no", "size", inline("blocks"))
    boxes = placed.groupBy("block").agg(F.min("size").alias("smallest"))
    fits = f"{100 + percent} * reach >= {percent} * (size + smallest)"
    return lookup_join(placed, boxes, ["block"], "semi", fits)


def _with_component(sets: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The sets with their ``component``. One that has no link yet is its own."""
    if labels is None:
        return sets.withColumn("component", col("set_no"))
    joined = sets.join(labels, "set_no", "left")
    return joined.withColumn("component", coalesce("component", "set_no"))


def _overlap_slack() -> Column:
    """High for a set with few rare shingles, which is the likeliest partner of any other."""
    return col("reach") / col("size")


def _find_unresolved_blocks(entries: DataFrame) -> DataFrame:
    """The blocks that span several components, each with its largest as the ``lead``."""
    parts = entries.groupBy("block", "component").agg(
        F.count("*").alias("sets"), F.max(_overlap_slack()).alias("slack")
    )
    blocks = parts.groupBy("block").agg(
        F.sum("sets").alias("n_indexed"),
        (F.sum("sets") - F.max("sets")).alias("n_probing"),
        max_by("component", expr("sets + slack / 2")).alias("lead"),
    )
    return blocks.where("n_probing > 0")


def _get_block_members(
    entries: DataFrame, blocks: DataFrame, points: DataFrame
) -> DataFrame:
    """The entries of these blocks, with their count vectors."""
    members = lookup_join(entries, blocks, ["block"], "inner")
    return members.join(points.select("set_no", "counts"), "set_no")


def _build_lead_cells(members: DataFrame, cell_rows: int) -> DataFrame:
    """Cells for the first sweep: a large block is cut into parts, and each gets the lead."""
    parts = ceil(col("n_indexed") / cell_rows)
    own = array(pmod(xxhash64("set_no", "block"), parts))
    chosen = when(expr("component = lead"), sequence(lit(0), parts - 1)).otherwise(own)
    roles = {
        "cell": xxhash64("block", "cell"),
        "indexed": lit(True),
        "probes": lit(True),
    }
    return members.withColumn("cell", explode(chosen)).withColumns(roles)


def _build_all_pairs_cells(members: DataFrame, cell_rows: int) -> DataFrame:
    """Cells in which every set outside its block's lead meets every other set of the block."""
    roles = {"indexed": lit(True), "probes": expr("component != lead")}
    return replicate_to_cells(members.withColumns(roles), "block", "set_no", cell_rows)


def _find_candidate_pairs(cells: DataFrame, percent: int, partners: int) -> DataFrame:
    """The pairs that the cells' trees admit, with up to so many ``partners`` per set and cell."""
    return (
        cells.repartition("cell")
        .sortWithinPartitions(
            "cell", expr("component != lead"), _overlap_slack().desc(), "set_no"
        )
        .mapInArrow(
            partial(_search_cells, percent, partners), "a long, b long, stopped boolean"
        )
        .groupBy("a", "b")
        .agg(F.max("stopped").alias("stopped"))
    )


def _verified(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar. One set ``b`` can be the candidate of a whole large group."""
    hot = find_hot_keys(pairs, ["b"])
    pairs = pairs.join(shingles.toDF("a", "of_a"), "a")
    pairs = salted_lookup_join(pairs, shingles.toDF("b", "of_b"), ["b"], hot)
    common = F.size(array_intersect("of_a", "of_b")).cast("long")
    # As a generated column it is computed once, where a plain one would be copied into the filter.
    pairs = pairs.withColumn("n_shared", explode(array(common)))
    both = F.size("of_a").cast("long") + F.size("of_b")
    similar = (100 + percent) * col("n_shared") >= percent * both
    return pairs.where(similar).select("a", "b", "n_shared")


def _digest(shingles: np.ndarray) -> list[int]:
    return np.frombuffer(xxhash.xxh3_128_digest(shingles), np.int64).tolist()


def _compute_profiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        sets = similarity.shingle_sets(batch["text"])
        profiles = [
            (
                *key,
                *_digest(shingles),
                len(shingles),
                len(similarity.witnesses(shingles)),
            )
            for key, shingles in zip(iter_rows(batch, *KEY_COLUMNS), sets, strict=True)
        ]
        yield rows_to_batch(profiles, _PROFILE_SCHEMA)


def _build_signature_records(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> np.ndarray:
    sets = list(similarity.shingle_sets(batch["text"]))
    witnesses = [similarity.witnesses(shingles) for shingles in sets]
    counts = [len(chosen) for chosen in witnesses]
    records = np.empty(sum(counts), _SIGNATURE_DTYPE)
    records["key"] = np.concatenate(witnesses)
    records["digest"] = np.repeat([_digest(shingles)[0] for shingles in sets], counts)
    return records


def _list_shingles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        sets = pa.array(
            list(similarity.shingle_sets(batch["text"])), pa.list_(pa.int64())
        )
        yield pa.record_batch({"set_no": batch["set_no"], "shingles": sets})


def _build_index_points(percent: int, batches: Batches) -> Batches:
    """Points from the shared shingles of each set; those of one set alone add to no overlap.

    Blocks are ordered from the rarest. A block's ``reach`` is the number of shingles in it and
    after it, which is all that the set can share with one that it has not met before.
    """
    for batch in rebatch_by_key(batches, "set_no", 1 << 16):
        set_no, size, holders, block, group = (
            column.to_numpy() for column in batch.columns
        )
        points = []
        for start, end in pairwise([*np.flatnonzero(is_run_start(set_no)), len(batch)]):
            spare = end - start + (-percent * int(size[start]) // 100)
            if spare < 0:
                continue
            blocks = block[start:end][
                np.lexsort((block[start:end], holders[start:end]))
            ]
            firsts = np.flatnonzero(is_run_start(blocks[: spare + 1]))
            reaches = zip(
                blocks[firsts].tolist(), (end - start - firsts).tolist(), strict=True
            )
            counts = np.bincount(group[start:end], minlength=_COUNT_VECTOR_SIZE)
            packed = counts.astype(np.min_scalar_type(counts.max())).tobytes()
            points.append((set_no[start], size[start], packed, list(reaches)))
        yield rows_to_batch(points, _POINT_SCHEMA)


def _search_cells(percent: int, partners: int, batches: Batches) -> Batches:
    """Candidate pairs, marked where set ``a`` has ``stopped`` at its number of partners."""
    for rows in rebatch_by_key(batches, "cell", _TREE_POINTS):
        vectors = rows["counts"].to_pylist()
        counts = np.stack(
            [
                np.frombuffer(one, f"<u{len(one) // _COUNT_VECTOR_SIZE}")
                for one in vectors
            ]
        )
        points = Boxes(
            counts, *[rows[name].to_numpy() for name in ("reach", "size", "component")]
        )
        cell = rows["cell"].to_numpy()
        set_no = rows["set_no"].to_numpy()
        tree = CountTree(points, np.array(rows["indexed"]), percent)
        wanted = np.full(len(rows), partners)
        found = tree.partners(
            np.flatnonzero(rows["probes"]), np.searchsorted(cell, cell), wanted
        )
        a, b = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
        yield pa.record_batch(
            {"a": set_no[a], "b": set_no[b], "stopped": wanted[a] == 0}
        )
