"""Suffix automata over words, and the matching statistics of texts against them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Every run of words of some passages, each with the place where it first ends.

    Passages are (doc, start, words) in order, so that the first place added is the earliest.
    A number after each passage keeps runs from going on into the next one.
    """

    def __init__(self, passages: Iterable[tuple[int, int, list[bytes]]]):
        self.steps: list[dict] = [{}]
        self.link, self.size, self.place = [-1], [0], [(0, 0)]
        last = 0
        for number, (doc, start, words) in enumerate(passages):
            for i, word in enumerate(words):
                last = self._extend(last, word, (doc, start + i))
            last = self._extend(last, number, (doc, start + len(words)))

    def _state(self, steps: dict, link: int, size: int, place: tuple[int, int]) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.size.append(size)
        self.place.append(place)
        return len(self.steps) - 1

    def _extend(self, last: int, word: bytes | int, place: tuple[int, int]) -> int:
        steps, link, size = self.steps, self.link, self.size
        new = self._state({}, 0, size[last] + 1, place)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            known = steps[at][word]
            if size[known] > size[at] + 1:  # shorter runs now end in more places than longer ones
                short = self._state(dict(steps[known]), link[known], size[at] + 1, self.place[known])
                while at >= 0 and steps[at].get(word) == known:
                    steps[at][word] = short
                    at = link[at]
                link[known] = known = short
            link[new] = known
        return new

    def first_ends(self, words: list[bytes], length: int) -> Iterator[tuple[int, int] | None]:
        """For each word from the ``length``-th on, where the run of ``length`` words up to it first ends, or None."""
        steps, link, size, place = self.steps, self.link, self.size, self.place
        at = matched = 0
        for i, word in enumerate(words, 1):
            while at and word not in steps[at]:
                at = link[at]
                matched = size[at]
            if word in steps[at]:
                at = steps[at][word]
                matched += 1
            if matched >= length:
                while size[link[at]] >= length:
                    at = link[at]
                    matched = size[at]
            if i >= length:
                yield place[at] if matched >= length else None
