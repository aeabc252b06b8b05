"""The memory that hashing a large batch of texts needs."""

import tracemalloc

import numpy as np
import pyarrow as pa

from playlens.llm.textblocks import flatten, row_blocks, shingle_sets


def test_hashing_a_full_batch_needs_little_memory():
    texts = pa.array([" ".join(f"w{i * k % 997}" for k in range(400)) for i in range(1, 4000)])
    data, bounds = flatten(texts)
    assert len(data) > 6 << 20
    tracemalloc.start()
    try:
        found = [len(shingles) for low, high in row_blocks(bounds)
                 for shingles in shingle_sets(data[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low], 3)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == len(texts) and np.min(found) > 0
    assert peak < 32 << 20
