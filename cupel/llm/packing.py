"""Pack token ids into fixed-length sequences using best-fit decreasing.

Concatenating all tokens and then splitting would truncate most documents. Here only documents
longer than a sequence are split, and the chunks are packed longest first, each into the sequence
it fits most tightly (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).

Chunks are hash-partitioned into pools, which also shuffles the corpus. Spark sorts each pool by
length, and a task packs it in a single streaming pass.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm.batches import Batches, rows_to_batch, iter_rows, split_batches
from cupel.llm.documents import sanitize_text
from cupel.llm.tokenizer import Tokenizer, encode_document
from cupel.operators.skew import build_largest_keys_filter
from cupel.settings import get_shuffle_partitions

# Number of duplicate rows that share a salt and therefore hash to the same pools.
_ROWS_PER_SALT = 1000

_CHUNK_SCHEMA = pa.schema(
    {
        "lot": pa.int64(),
        "doc_id": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int32(),
        "ids": pa.binary(),
    }
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "pool": pa.int64(),
        "sequence_no": pa.int64(),
        "sequence_length": pa.int32(),
        "n_tokens": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
    }
)


class DocumentChunk(NamedTuple):
    """A slice of ``length`` token ids from a document, starting at token ``offset``."""

    pool: int
    doc_id: int | None
    offset: int
    length: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    sequence_length: int = 2048,
    pool_bytes: int = 1 << 22,
) -> DataFrame:
    """Return one row per packed training sequence, keyed by ``pool`` and ``sequence_no``.

    ``input_ids`` and ``position_ids`` each hold a matrix row of ``sequence_length`` little-endian
    integers, 16-bit if both fit and 32-bit otherwise. The first ``n_tokens`` are document segments,
    and the rest is padded with the end-of-text id at position 0. Positions restart in each segment.
    Segment i spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and holds the tokens of
    ``doc_ids[i]`` starting at ``doc_offsets[i]``, so every text can be reconstructed exactly.

    Every row, including duplicates, is packed once and ends with the end-of-text id; null or empty
    text produces only that id. Null ids are preserved and extra columns are ignored. Ties are
    broken by id, so the result does not depend on the partitioning. Each pool holds about
    ``pool_bytes`` of text; larger pools need less padding but more memory. Empty input returns no
    rows.
    """
    if sequence_length < 1 or pool_bytes < 1:
        raise ValueError("sequence_length and pool_bytes must be positive")
    padding = tokenizer.end_of_text
    dtype = np.dtype("<u2" if max(padding, sequence_length - 1) < 1 << 16 else "<u4")
    (total_bytes,) = docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()
    n_pools = (total_bytes or 0) // pool_bytes + 1
    n_partitions = min(n_pools, get_shuffle_partitions(docs.sparkSession))

    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text(col("text")).alias("text")
    )
    chunk_texts = partial(_tokenize_and_chunk, tokenizer, sequence_length, dtype)
    pack_chunks = partial(
        _pack_sequences, sequence_length, dtype, padding, 2 * pool_bytes
    )
    return (
        _salt_hot_rows(texts, n_partitions)
        .mapInArrow(chunk_texts, from_arrow_schema(_CHUNK_SCHEMA))
        .withColumn("pool", pmod(xxhash64("lot", "doc_id", "offset", "ids"), n_pools))
        .drop("lot")
        .repartitionById(n_partitions, (col("pool") % n_partitions).cast("int"))
        .sortWithinPartitions("pool", desc("length"), "doc_id", "offset", "ids")
        .mapInArrow(pack_chunks, from_arrow_schema(_SEQUENCE_SCHEMA))
    )


def write_packed(sequences: DataFrame, path: str) -> None:
    """Write sequences to Parquet without dictionary encoding, which only adds overhead here."""
    sequences.write.option("parquet.enable.dictionary", "false").parquet(path)


def as_matrices(sequences: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    """Decode stored ``input_ids`` and ``position_ids`` into 2D arrays for training."""
    length = sequences["sequence_length"][0].as_py() if len(sequences) else 0
    matrices = {}
    for name in ("input_ids", "position_ids"):
        rows = sequences[name].to_pylist()
        dtype = f"<u{len(rows[0]) // length}" if rows else "<u2"
        matrices[name] = np.frombuffer(b"".join(rows), dtype).reshape(len(rows), length)
    return matrices


class _OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree.

    Each node stores the largest remaining capacity in its range, so a best-fit lookup takes
    O(log length) time regardless of the number of sequences.
    """

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[list[DocumentChunk]]] = {}

    def add(self, sequence: list[DocumentChunk], capacity: int) -> None:
        self._by_room.setdefault(capacity, []).append(sequence)
        self._update(capacity)

    def take_tightest(
        self, min_capacity: int
    ) -> tuple[list[DocumentChunk], int] | None:
        """Pop the best-fit sequence for ``min_capacity`` and return it with its capacity."""
        if self._largest[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < min_capacity)
        capacity = node - self._leaves
        sequence = self._by_room[capacity].pop()
        self._update(capacity)
        return sequence, capacity

    def drain(self) -> Iterator[list[DocumentChunk]]:
        while best_fit := self.take_tightest(1):
            yield best_fit[0]

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._by_room[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def pack_best_fit(
    chunks: Iterable[DocumentChunk], length: int, held_tokens: int
) -> Iterator[list[DocumentChunk]]:
    """Add each chunk to the fullest sequence that can hold it, or start a new sequence.

    Full sequences are yielded immediately. If the open sequences buffer more than ``held_tokens``,
    they are all flushed, which adds padding but drops no tokens.
    """
    open_sequences = _OpenSequences(length)
    buffered_tokens = 0
    for chunk in chunks:
        sequence, capacity = open_sequences.take_tightest(chunk.length) or ([], length)
        sequence.append(chunk)
        buffered_tokens += chunk.length
        if capacity == chunk.length:
            buffered_tokens -= length
            yield sequence
        else:
            open_sequences.add(sequence, capacity - chunk.length)
        if buffered_tokens > held_tokens:
            buffered_tokens = 0
            yield from open_sequences.drain()
    yield from open_sequences.drain()


def _salt_hot_rows(texts: DataFrame, n_partitions: int) -> DataFrame:
    """Add a salt column, ``lot``, that splits heavily duplicated rows into groups.

    Without a salt, all duplicates would hash to the same pool. Hot key detection reads only ids.
    """
    frequent_ids = texts.groupBy("doc_id").count().where(col("count") > _ROWS_PER_SALT)
    is_hot = build_largest_keys_filter(frequent_ids, ["doc_id"])
    with_default_salt = texts.withColumn("lot", lit(0).cast("long"))
    if is_hot is None:
        return with_default_salt
    hot_counts = texts.where(is_hot).groupBy("doc_id", "text").count()
    salt_groups = hot_counts.withColumn(
        "lot", expr(f"explode(sequence(0, count - 1, {_ROWS_PER_SALT}))")
    )
    exploded_salt = expr(
        f"explode(array_repeat(lot, int(least(count - lot, {_ROWS_PER_SALT}))))"
    )
    salted = salt_groups.repartition(n_partitions).select(
        "doc_id", "text", exploded_salt.alias("lot")
    )
    return with_default_salt.where(~is_hot).unionByName(salted)


def _tokenize_and_chunk(
    tokenizer: Tokenizer, length: int, kind: np.dtype, batches: Batches
) -> Batches:
    encoding = tokenizer.encoding()
    for batch in split_batches(batches):
        chunks = []
        for salt, doc_id, text in iter_rows(batch, "lot", "doc_id", "text"):
            token_ids = encode_document(encoding, text).astype(kind)
            for offset in range(0, len(token_ids), length):
                chunk = token_ids[offset : offset + length]
                chunks.append((salt, doc_id, offset, len(chunk), chunk.tobytes()))
        yield rows_to_batch(chunks, _CHUNK_SCHEMA)


def _pack_sequences(
    length: int, kind: np.dtype, padding: int, held_tokens: int, batches: Batches
) -> Batches:
    pad_bytes = np.full(length, padding, kind).tobytes()
    positions = np.arange(length, dtype=kind)

    def build_row(sequence_no: int, chunks: list[DocumentChunk]) -> tuple:
        cu_seqlens = [0, *accumulate(chunk.length for chunk in chunks)]
        input_ids = b"".join(chunk.ids for chunk in chunks)
        position_ids = b"".join(positions[: chunk.length] for chunk in chunks)
        return (
            chunks[0].pool,
            sequence_no,
            length,
            cu_seqlens[-1],
            input_ids + pad_bytes[len(input_ids) :],
            position_ids.ljust(len(pad_bytes), b"\0"),
            cu_seqlens,
            [chunk.doc_id for chunk in chunks],
            [chunk.offset for chunk in chunks],
        )

    chunk_stream = (
        DocumentChunk(*row)
        for batch in batches
        for row in iter_rows(batch, *DocumentChunk._fields)
    )
    for _, pool_chunks in groupby(chunk_stream, attrgetter("pool")):
        for numbered_sequences in batched(
            enumerate(pack_best_fit(pool_chunks, length, held_tokens)), 256
        ):
            yield rows_to_batch(
                [build_row(*sequence) for sequence in numbered_sequences],
                _SEQUENCE_SCHEMA,
            )
