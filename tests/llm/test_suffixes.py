import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.suffixes import FmIndex, build_suffix_array

symbol_lists = st.lists(st.sampled_from([1, 2, 3, 70_000]), max_size=200)


@settings(deadline=None, database=None)
@given(symbol_lists, st.integers(1, 4))
def test_suffixes_are_sorted(symbols, repeats):
    symbols = symbols * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@settings(deadline=None, database=None)
@given(symbol_lists, st.lists(st.sampled_from([1, 2, 3]), min_size=1, max_size=4))
def test_fm_index_locates_every_occurrence(symbols, pattern):
    symbols = [*symbols, 3]
    index = FmIndex(np.array(symbols), sample_rate=5)
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected
