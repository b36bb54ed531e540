"""The suffix automaton against a search of all passages, on words drawn at random."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from provkit.llm.suffix_automaton import SuffixAutomaton

TEXT = st.lists(st.integers(0, 2), max_size=14)


@given(st.lists(TEXT, max_size=5), TEXT, st.integers(1, 5))
def test_first_ends_equal_a_search(texts, asked, size):
    automaton, ends, place = SuffixAutomaton(), {}, 0
    for text in texts:
        automaton.add(text, place)
        for i in range(len(text) - size + 1):
            ends.setdefault(tuple(text[i : i + size]), place + i + size - 1)
        place += len(text)
    for text in [asked, *texts]:
        windows = [tuple(text[i : i + size]) for i in range(len(text) - size + 1)]
        assert automaton.first_ends(text, size) == [ends.get(w, -1) for w in windows]
