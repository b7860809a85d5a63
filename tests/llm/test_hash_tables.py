"""Hash tables and packed arrays, with numbers made up for the test."""

import numpy as np
import pytest

from recordprep.llm.hash_tables import find, pack_arrays, pack_table, unpack_arrays
from recordprep.llm.word_pairs import COUNT


@pytest.mark.parametrize("size", [0, 1, 17, 50_000])
def test_tables_find_what_they_hold_and_nothing_else(size):
    rng = np.random.default_rng(size)
    keys = np.unique(rng.integers(0, 1 << 40, 2 * size, np.uint64))  # alike in their first bits
    rng.shuffle(keys)
    known, unknown = keys[:size], keys[size:]
    fields = [rng.choice([0, 1, 1, 1, 255, 256, 1 << 40], size), rng.choice([0, 0, 0, 7], size)]
    table = np.frombuffer(pack_table(known, fields, {"a": 1, "b": 0}) + b"\n", np.uint8)
    found = find(table, np.append(unknown, known), {"a": 1, "b": 0})
    for values, expected in zip(found.values(), fields):
        assert values.tolist() == [0] * len(unknown) + expected.tolist()


def test_keys_with_usual_counts_take_less_than_five_bytes():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 100_000, np.uint64)
    assert len(pack_table(keys, [np.ones(len(keys), np.int64)], COUNT)) < 5 * len(keys)


def test_packed_arrays_come_back():
    arrays = [np.array([0, 1, 1 << 40]), np.array([], np.int64), np.array([True, False]), np.array([-1])]
    assert [x.tolist() for x in unpack_arrays(memoryview(pack_arrays(arrays)))] == [x.tolist() for x in arrays]
