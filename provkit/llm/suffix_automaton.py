"""A suffix automaton of reference texts, for finding where any of their passages first stands."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """All passages of the texts added so far, in at most two states per word.

    A state stands for passages that end at the same places. It knows the first of them, so
    texts are added in the order in which one counts as earlier than another.
    """

    def __init__(self) -> None:
        self._steps: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._first = [-1]

    def add(self, words: Iterable[int], place: int = 0) -> None:
        """Add a text whose words stand at ``place`` and after."""
        steps, link, length, first = self._steps, self._link, self._length, self._first
        last = 0
        for end, word in enumerate(words, place):
            if word in steps[last]:
                last = self._reached(last, word)
                continue
            new = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            first.append(end)
            link.append(0)
            while last >= 0 and word not in steps[last]:
                steps[last][word] = new
                last = link[last]
            if last >= 0:
                link[new] = self._reached(last, word)
            last = new

    def _reached(self, state: int, word: int) -> int:
        """The state of ``state``'s longest passage followed by ``word``, apart from longer ones."""
        steps, link, length = self._steps, self._link, self._length
        known = steps[state][word]
        if length[known] == length[state] + 1:
            return known
        split = len(steps)
        steps.append(steps[known].copy())
        length.append(length[state] + 1)
        self._first.append(self._first[known])
        link.append(link[known])
        link[known] = split
        while state >= 0 and steps[state].get(word) == known:
            steps[state][word] = split
            state = link[state]
        return split

    def first_ends(self, words: Sequence[int], size: int) -> list[int]:
        """For each window of ``size`` words, the place where its first copy ends, or -1.

        The text is read once. The longest passage that ends at a word and stands in the
        automaton tells whether the window does.
        """
        steps, link, length, first = self._steps, self._link, self._length, self._first
        found, state, held = [], 0, 0
        for word in words:
            while state and word not in steps[state]:
                state = link[state]
                held = length[state]
            if word in steps[state]:
                state = steps[state][word]
                held += 1
            if held >= size:
                held = size
                while length[link[state]] >= size:
                    state = link[state]
                found.append(first[state])
            else:
                found.append(-1)
        return found[size - 1 :]
