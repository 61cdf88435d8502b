import numpy as np
import pyarrow as pa

from cupel.llm import meetings


def test_hot_key_is_spread_evenly_across_buckets_without_losing_lines():
    def build_single_key_entries(batch):
        dtypes = {"key": np.uint64, "weight": np.uint8, "probes": bool}
        constant_columns = {
            name: np.ones(len(batch), dtype) for name, dtype in dtypes.items()
        }
        return constant_columns | {"line": batch["line"].to_numpy()}

    # The line IDs span two pages, except for the last, which is alone in a third.
    line_ids = [*range(60_000, 70_000), 5 << 33]
    batch = pa.record_batch({"line": line_ids, "text": ["a"] * len(line_ids)})
    blocks = pa.Table.from_batches(
        meetings._bucket_entries(build_single_key_entries, 10, [batch])
    ).sort_by("bucket")
    word_counts = [len(block) // 8 for block in blocks["words"].to_pylist()]
    assert np.bincount(blocks["bucket"].to_numpy(), word_counts).max() < 1100
    collisions = pa.Table.from_batches(
        meetings._find_bucket_collisions(blocks.to_batches())
    )
    assert sorted(collisions["line"].to_pylist()) == line_ids
    assert all(collisions["crowded"].to_pylist())
