"""Byte-level BPE encoding of many short pieces at once.

The last token of every prefix is found for all pieces together, one byte
further at a time, with array operations in place of a loop over each piece.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

import numpy as np

from .hashing import mix

if TYPE_CHECKING:
    from .bpe import BytePairEncoder

NEVER = 1 << 31
#: Pairs of tokens whose answers are remembered, as a power of two.
REMEMBERED_BITS = 19


def _chains(encoder: BytePairEncoder, side: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each token, where its parts at one end begin in a list that goes from one byte to the whole token."""
    starts, parts = np.zeros(size, np.int64), []
    for token in encoder.size:
        chain = [NEVER, token]
        while chain[-1] in encoder.halves:
            chain.append(encoder.halves[chain[-1]][side])
        starts[token] = len(parts)
        parts += chain[::-1]
    return starts, np.array(parts, np.int64)


class PieceEncoder:
    """Array forms of an encoder's tables, for pieces of up to ``LONGEST`` bytes."""

    LONGEST = 48

    def __init__(self, encoder: BytePairEncoder) -> None:
        size = max(encoder.token_bytes) + 1
        self.right_start, self.right = _chains(encoder, 1, size)
        self.left_start, self.left = _chains(encoder, 0, size)
        ranks = encoder.ranks
        joined = [
            (ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        ]
        self.pairs, self.joined = np.array(sorted(joined), np.int64).reshape(-1, 2).T.copy()
        self.size, self.shorter = np.zeros(size, np.int64), np.full(size, -1)
        for token, n in encoder.size.items():
            self.size[token], self.shorter[token] = n, encoder.shorter[token]
        self.at_state = np.array(encoder.at_state)
        states = encoder.states
        edges = sorted((states[x[:-1]] << 8 | x[-1], number) for x, number in states.items() if x)
        self.edges, self.reached = np.array(edges, np.int64).T.copy()
        self.fallback = np.array([next(states[x[i:]] for i in range(1, len(x) + 1) if x[i:] in states) if x else 0 for x in encoder.state_bytes])
        self.asked, self.answers = np.full(1 << REMEMBERED_BITS, -1), np.zeros(1 << REMEMBERED_BITS, bool)

    def _move(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The longest beginning of a token that ends at the next byte."""
        out, state, left = np.empty(len(state), np.int64), state.copy(), np.arange(len(state))
        while len(left):
            key = state[left] << 8 | byte[left]
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            known = self.edges[at] == key
            out[left[known]] = self.reached[at[known]]
            left = left[~known]
            state[left] = self.fallback[state[left]]
        return out

    def _compare(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether no part of the first token merges with one of the second before both are whole."""
        i, j, left, out = self.right_start[first], self.left_start[second], np.arange(len(first)), np.ones(len(first), bool)
        while len(left):
            key = self.right[i] << 32 | self.left[j]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            merged = np.where(self.pairs[at] == key, self.joined[at], NEVER)
            until, other_until = self.right[i + 1], self.left[j + 1]
            # of equal merges the leftmost comes first
            bad = (merged < until) & (merged <= other_until)
            out[left[bad]] = False
            on = ~bad & (np.minimum(until, other_until) < NEVER)
            step = (until <= other_until)[on]
            i, j, left = i[on] + step, j[on] + ~step, left[on]
        return out

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """True where the encoding of both tokens' bytes is these two tokens."""
        key = first << 32 | second
        slot = (mix(key.view(np.uint64)) >> np.uint64(64 - REMEMBERED_BITS)).astype(np.int64)
        out, new = self.answers[slot], np.flatnonzero(self.asked[slot] != key)
        if len(new):
            out[new] = self._compare(first[new], second[new])
            self.asked[slot[new]] = key[new]
            # pairs that share a slot must leave one pair with its own answer
            last = new[self.asked[slot[new]] == key[new]]
            self.answers[slot[last]] = out[last]
        return out

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, packed as unsigned 32-bit integers; a piece has 1 to ``LONGEST`` bytes."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        data, sizes = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64), sizes[order]
        last = np.full((len(pieces), int(sizes[0]) + 1 if len(pieces) else 1), -1)
        state = np.zeros(len(pieces), np.int64)
        for end in range(1, last.shape[1]):
            n = int(np.searchsorted(-sizes, -end, side="right"))
            state = self._move(state[:n], data[starts[:n] + end - 1])
            token, left = self.at_state[state], np.arange(n)
            while len(left):
                now = token[left]
                if (now < 0).any():
                    raise ValueError("no token for a byte")
                before = last[left, end - self.size[now]]
                fits = before < 0
                inner = np.flatnonzero(~fits)
                fits[inner] = self.may_follow(before[inner], now[inner])
                last[left[fits], end] = now[fits]
                left = left[~fits]
                token[left] = self.shorter[token[left]]
        found, rows, ends = [], np.arange(len(pieces)), sizes.copy()
        while len(rows):
            token = last[rows, ends]
            found.append((rows, ends, token))
            ends = ends - self.size[token]
            rows, ends = rows[ends > 0], ends[ends > 0]
        if not found:
            return []
        rows, ends, token = map(np.concatenate, zip(*found))
        rows = order[rows]
        packed = token[np.lexsort((ends, rows))].astype("<u4").tobytes()
        bounds = [0, *np.cumsum(4 * np.bincount(rows, minlength=len(pieces))).tolist()]
        return [packed[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
