"""A bounded memory for what is worked out once for each word."""

from __future__ import annotations

from collections.abc import Callable, Iterable

#: Words after which the oldest ones are forgotten; up to twice as many are held.
REMEMBERED = 200_000


class WordMemory:
    """Remembers values of words in two halves.

    Once the newer half is full, the older one is dropped and the newer one takes
    its place. A word that is met again moves to the newer half, so frequent words stay.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable], most: int = REMEMBERED) -> None:
        self.learn, self.most = learn, most
        self.newer: dict = {}
        self.older: dict = {}

    def values(self, words: set[str]) -> dict:
        """A mapping that has the value of each of ``words``, until the next call."""
        if len(self.newer) >= self.most:
            self.older, self.newer = self.newer, {}
        missing = words.difference(self.newer)
        again = missing.intersection(self.older) if self.older else set()
        self.newer.update(zip(again, map(self.older.__getitem__, again)))
        new = list(missing.difference(again))
        self.newer.update(zip(new, self.learn(new)))
        return self.newer
