"""The array kernels of the deduplication jobs against plain Python."""

import numpy as np
import pyarrow as pa

from txnscore.llm.components import _forest
from txnscore.llm.lines import BANDS, BINS, ROWS, SHINGLE_CHARACTERS, line_sets
from txnscore.llm.similar import band_keys, signatures


def test_line_sets_hold_every_run_of_characters():
    lines = ["", "a", "1234", "12345", "123456", "abababababab", "a\0", "zażółć gęślą", "é😀é😀é😀é", "abab", ""]
    size = SHINGLE_CHARACTERS
    expected = [{x[i:i + size] for i in range(max(len(x) - size + 1, min(len(x), 1)))} for x in lines]
    sets = [set(x.tolist()) for x in line_sets([x.encode() for x in lines])]
    assert [len(x) for x in sets] == [len(x) for x in expected]
    assert [[len(a & b) for b in sets] for a in sets] == [[len(a & b) for b in expected] for a in expected]
    assert [len(x) for x in line_sets([b"\xff\xfe broken", b"\xc3"])] == [5, 1]  # bytes that are no UTF-8
    assert line_sets([]) == []


def test_sets_just_similar_enough_share_a_band():
    pairs, common, own = 20_000, 178, 22  # a similarity of 0.802
    values = np.random.default_rng(9).integers(0, 1 << 64, (pairs, common + 2 * own), dtype=np.uint64)
    sizes = np.full(pairs, common + own)
    left, right = (band_keys(signatures(x.reshape(-1), sizes, BINS), BANDS, ROWS)
                   for x in (values[:, :common + own], np.delete(values, np.s_[common:common + own], axis=1)))
    assert (left != right).all(axis=1).mean() < 0.0075


def components(edges):
    group = {}
    for a, b in edges:
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    return {frozenset(x) for x in group.values() if len(x) > 1}


def test_forest_keeps_the_components_with_one_edge_a_node():
    rng = np.random.default_rng(5)
    chain = rng.permutation(400)
    edges = [*zip(chain[:-1], chain[1:]), *(rng.integers(1000, 1900, (500, 2))), (-7, 2**62), (2**62, -7), (5000, 5000)]
    table = np.array(edges, dtype=np.int64)
    batches = [pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1])], names=["a", "b"])
               for x in np.array_split(table, 7)]
    kept = [(a, b) for x in _forest(batches) for a, b in zip(*(c.to_pylist() for c in x.columns))]
    assert components(kept) == components(table.tolist())
    assert len({a for a, _ in kept}) == len(kept)
    assert not [*_forest([])]
