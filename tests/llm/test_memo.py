"""Test MemoizedFunction against uncached calls to the wrapped function."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lendspark.llm.memo import MemoizedFunction

STRING_STRATEGY = st.text("ab\x00é", max_size=3) | st.text(max_size=3).map(
    lambda middle: f"{'x' * 20}{middle}{'y' * 20}"
)


def code_points(words):
    return pa.array([list(map(ord, word)) for word in words], pa.list_(pa.int32()))


@settings(deadline=None, max_examples=200)
@given(
    st.sampled_from([0, 5, 40, 10_000]),
    st.lists(st.lists(STRING_STRATEGY, max_size=30), max_size=6),
)
def test_results_are_correct_at_any_cache_occupancy(cache_limit, batches):
    memoized = MemoizedFunction(code_points, cache_limit)
    for words in batches:
        assert memoized(pa.array(["skipped", *words])[1:]).equals(code_points(words))


def test_cached_strings_are_not_recomputed():
    computed = []

    def code_points_spy(words):
        computed.extend(words)
        return code_points(words)

    memoized = MemoizedFunction(code_points_spy)
    words = [f"word{i}" for i in range(300)]
    for batch in (words[:200] * 2, words[100:], words[::-1]):
        assert memoized(pa.array(batch, pa.large_string())).equals(code_points(batch))
    assert computed == words
