import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from cupel.llm.packing import (
    DocumentChunk,
    as_matrices,
    pack_best_fit,
    pack_documents,
    write_packed,
)
from cupel.llm.tokenizer import Tokenizer, encode_document
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import create_df


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.mark.parametrize("length", [64, 70_000])
def test_texts_round_trip_through_stored_matrices(spark, tokenizer, tmp_path, length):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, rng.randrange(60)) for _ in range(300)],
    ]
    docs_df = create_documents_df(spark, texts)
    packed_df = pack_documents(
        docs_df, tokenizer, sequence_length=length, pool_bytes=20_000
    )
    write_packed(packed_df, str(tmp_path / "packed"))
    stored_table = pq.read_table(tmp_path / "packed")
    matrices = as_matrices(stored_table)
    assert (
        matrices["input_ids"].shape
        == matrices["position_ids"].shape
        == (len(stored_table), length)
    )

    chunks_by_doc = defaultdict(dict)
    for row, token_ids, positions in zip(
        stored_table.to_pylist(), *matrices.values(), strict=True
    ):
        n_tokens = row["n_tokens"]
        assert row["cu_seqlens"][-1] == n_tokens
        assert (
            set(token_ids[n_tokens:]) <= {tokenizer.end_of_text}
            and not positions[n_tokens:].any()
        )
        segments = zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"]), strict=True
        )
        for doc_id, offset, (start, end) in segments:
            assert positions[start:end].tolist() == list(range(end - start))
            assert offset % length == 0 and offset not in chunks_by_doc[doc_id]
            chunks_by_doc[doc_id][offset] = token_ids[start:end].tolist()

    encoding = tokenizer.encoding()
    for doc_id, text in enumerate(texts):
        *token_ids, last_token = (
            token
            for _, chunk in sorted(chunks_by_doc[doc_id].items())
            for token in chunk
        )
        assert (
            last_token == tokenizer.end_of_text
            and token_ids == encoding.encode_ordinary(text or "")
        )
        assert encoding.decode(token_ids) == (text or "")


def test_packing_is_dense_and_independent_of_partitioning(
    spark, tokenizer, sample_data
):
    docs_df = spark.read.parquet(f"{sample_data}/documents.parquet")
    first, second = (
        sorted(pack_documents(df, tokenizer).collect())
        for df in (docs_df, docs_df.repartition(5))
    )
    assert first == second
    assert sum(row.n_tokens for row in first) > 0.99 * 2048 * len(first)


def test_duplicate_rows_are_spread_across_pools(spark, tokenizer):
    rows = (
        [(None, None)] * 20_500 + [(7, "again")] * 10_001 + [(7, "once"), (8, "again")]
    )
    docs_df = create_df(spark, "doc_id long, text string", *rows)
    first, second = (
        sorted(pack_documents(df, tokenizer, pool_bytes=10_000).collect())
        for df in (docs_df, docs_df.repartition(5))
    )
    assert first == second
    pool_assignments = [(row.pool, doc_id) for row in first for doc_id in row.doc_ids]
    assert Counter(doc_id for _, doc_id in pool_assignments) == {
        None: 20_500,
        7: 10_002,
        8: 1,
    }
    assert max(Counter(pool for pool, _ in pool_assignments).values()) < len(rows) / 3


def test_tree_based_best_fit_matches_linear_scan():
    rng = random.Random(2)
    for capacity in (1, 16, 100):
        chunk_sizes = sorted(
            (rng.randint(1, capacity) for _ in range(300)), reverse=True
        )
        loads = []
        for size in chunk_sizes:
            candidate_loads = [load for load in loads if load + size <= capacity]
            if candidate_loads:
                loads.remove(max(candidate_loads))
            loads.append(max(candidate_loads, default=0) + size)
        sequences = pack_best_fit(
            [DocumentChunk(0, 0, 0, size, b"") for size in chunk_sizes], capacity, 10**9
        )
        assert sorted(
            sum(chunk.length for chunk in sequence) for sequence in sequences
        ) == sorted(loads)


def test_flushing_partial_sequences_preserves_all_chunks():
    chunks = [DocumentChunk(0, i, 0, 7 - i // 20, b"") for i in range(100)]
    assert (
        sorted(
            chunk for sequence in pack_best_fit(chunks, 10, 30) for chunk in sequence
        )
        == chunks
    )


def test_very_long_texts_are_tokenized_without_truncation(tokenizer):
    encoding = tokenizer.encoding()
    text = generate_text(random.Random(3), 30_000).replace("a ", "a \n  ")
    assert encode_document(encoding, text)[:-1].tolist() == encoding.encode_ordinary(
        text
    )
    for char_run in (" " * 1_100_000, "é" * 60_000):
        assert (
            encoding.decode(encode_document(encoding, char_run)[:-1].tolist())
            == char_run
        )
