"""Test that the suffix automaton finds the same longest matches as a brute-force substring search."""

from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.automaton import build_automaton

TEXT_STRATEGY = st.text("abc", max_size=20)


@given(st.lists(TEXT_STRATEGY, max_size=4), TEXT_STRATEGY)
def test_longest_matches_equal_brute_force(sequences, text):
    automaton, prefix_states = build_automaton(sequences)
    expected = [
        max(
            (
                stop - start
                for start in range(stop)
                if any(text[start:stop] in seq for seq in sequences)
            ),
            default=0,
        )
        for stop in range(1, len(text) + 1)
    ]
    assert automaton.scanner()(text)[1] == expected
    assert prefix_states.tolist() == [
        state for seq in sequences for state in automaton.scanner()(seq)[0]
    ]
    assert len(automaton.links) <= 2 * sum(map(len, sequences)) + 1
