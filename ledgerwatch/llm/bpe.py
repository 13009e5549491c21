"""Byte-level BPE encoding by prefixes, and decoding.

Of all tokens that end at some byte, exactly one is the last token of that
prefix's encoding. Storing it for every prefix gives the encoding of a piece in
one pass, however long the piece is, and allows exact changes: an appended byte
adds an entry, and after an edit only entries near it differ.

Whether a token may follow another depends on the two alone: no part of the
first, while it is still a part, may merge with a part of the second.
"""

from __future__ import annotations

import base64
import math
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe_batches import PieceEncoder
from .frames import whole_text
from .hashing import row_slices
from .words import WordMemory

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words, and pieces, after which the oldest are forgotten.
REMEMBERED = 80_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token ranks from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def merge(data: bytes, ranks: dict[bytes, int], below: float = math.inf) -> list[bytes]:
    """Plain BPE: join the neighbours of lowest rank, the leftmost first, as long as there are any below the limit."""
    parts = [data[i : i + 1] for i in range(len(data))]
    while len(parts) > 1:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], math.inf), i) for i in range(len(parts) - 1))
        if rank >= below:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class BytePairEncoder:
    """Encodes and decodes bytes by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.reached: dict[bytes, int] = {}
        for token, rank in ranks.items():
            parts = merge(token, ranks, rank)
            if len(parts) <= 2 and all(p in ranks for p in parts):
                self.reached[token] = rank
                if len(parts) == 2:
                    self.halves[rank] = (ranks[parts[0]], ranks[parts[1]])
        self.longest = max(map(len, self.reached))
        #: Beginnings of tokens by number; a state is the longest of them that ends at some byte.
        self.states = {b"": 0}
        for token in sorted(self.reached):
            for n in range(1, len(token) + 1):
                self.states.setdefault(token[:n], len(self.states))
        self.state_bytes = list(self.states)
        self.moves: dict[int, int] = {}
        #: The longest token that ends each state, and the next shorter one that ends each token.
        self.at_state = [self._longest_end(x) for x in self.state_bytes]
        self.shorter = {rank: self._longest_end(token[1:]) for token, rank in self.reached.items()}
        self.size = {rank: len(token) for token, rank in self.reached.items()}
        self.fits: dict[int, bool] = {}

    def _longest_end(self, data: bytes) -> int:
        return next((self.reached[data[i:]] for i in range(len(data)) if data[i:] in self.reached), -1)

    def _move(self, state: int, byte: int) -> int:
        data = self.state_bytes[state] + bytes([byte])
        while data not in self.states:
            data = data[1:]
        self.moves[state << 8 | byte] = found = self.states[data]
        return found

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """The parts at one end of a token, from one byte to the whole, each with the rank at which it is merged."""
        parts, until = [], math.inf
        while True:
            parts.append((self.token_bytes[token], until))
            if token not in self.halves:
                return parts[::-1]
            until, token = token, self.halves[token][side]

    def may_follow(self, first: int, second: int) -> bool:
        """True if the encoding of both tokens' bytes is these two tokens."""
        if len(self.fits) > 250_000:
            self.fits.clear()
        self.fits[first << 32 | second] = found = self._may_follow(first, second)
        return found

    def _may_follow(self, first: int, second: int) -> bool:
        left, right, i, j = self._edge(first, 1), self._edge(second, 0), 0, 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            joined = self.ranks.get(a + b, math.inf)
            # of equal merges the leftmost comes first
            if joined < a_until and joined <= b_until and joined < math.inf:
                return False
            if a_until == b_until == math.inf:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def extend(self, data: bytes, last: list[int], states: list[int]) -> None:
        """Add the last token and the state of every longer prefix of ``data``."""
        moves, fits, size, shorter, at_state, state = self.moves, self.fits, self.size, self.shorter, self.at_state, states[-1]
        end = len(last) - 1
        for byte in data[end:]:
            end += 1
            state = moves.get(state << 8 | byte) or self._move(state, byte)
            token = at_state[state]
            while token >= 0:
                before = last[end - size[token]]
                if before < 0:
                    break
                fit = fits.get(before << 32 | token)
                if fit or (fit is None and self.may_follow(before, token)):
                    break
                token = shorter[token]
            if token < 0:
                raise ValueError(f"no token for byte {byte}")
            last.append(token)
            states.append(state)

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        return PrefixEncoding(self, piece).ids()


class PrefixEncoding:
    """The encoding of a changing piece of bytes."""

    def __init__(self, encoder: BytePairEncoder, data: bytes = b"") -> None:
        self.encoder, self.data, self.last, self.states = encoder, b"", [-1], [0]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier entries stay as they are."""
        self.data += more
        self.encoder.extend(self.data, self.last, self.states)

    def become(self, data: bytes) -> None:
        """Turn into the encoding of other bytes, keeping the entries of the prefix that they share."""
        shared = 0
        for a, b in zip(self.data, data):
            if a != b:
                break
            shared += 1
        del self.last[shared + 1 :], self.states[shared + 1 :]
        self.data = data
        self.encoder.extend(data, self.last, self.states)

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of ``data[start:stop]``; returns how many entries were worked out anew.

        Once as many entries in a row as the longest token has bytes are what
        they were before, all later ones are too.
        """
        last, states, moved, step = self.last, self.states, start + len(new) - stop, self.encoder.longest
        self.data = self.data[:start] + new + self.data[stop:]
        self.last, self.states = last[: start + 1], states[: start + 1]
        self.encoder.extend(self.data[: start + len(new)], self.last, self.states)
        end = start + len(new)
        while end < len(self.data):
            before, end = end, min(end + step, len(self.data))
            self.encoder.extend(self.data[:end], self.last, self.states)
            if end - before == step and self.last[before + 1 :] == last[before - moved + 1 : end - moved + 1]:
                self.last.extend(last[end - moved + 1 :])
                self.states.extend(states[end - moved + 1 :])
                break
        return end - start

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.encoder.token_bytes[self.last[end]])
        return found[::-1]


class TextEncoder:
    """Encodes texts by way of their words and the pieces of these, remembering the ids of both.

    No piece reaches from a word over the space after it. Unless a space follows
    other white space, words can be encoded one by one; the keys are words, each
    with a space before it.
    """

    _LOOSE = re.compile(r"\s ")

    def __init__(self, encoder: BytePairEncoder, pattern: str) -> None:
        self.encoder, self.split = encoder, regex.compile(pattern).findall
        self.by_words, self.batches = pattern == SPLIT_PATTERN, PieceEncoder(encoder)
        self.pieces, self.words = WordMemory(self._encode_pieces, REMEMBERED), WordMemory(self._join_pieces, REMEMBERED)

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        ranks, data = self.encoder.ranks, [p.encode() for p in pieces]
        short = [x for x in data if x not in ranks and len(x) <= self.batches.LONGEST]
        found = dict(zip(short, self.batches.encode(short)))
        return (found[x] if x in found else pack(self.encoder.encode(x)) for x in data)

    def _join_pieces(self, words: list[str]) -> list[bytes]:
        split = [self.split(w) for w in words]
        known = self.pieces.values(set().union(*split))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        parts = []
        for text in texts:
            if not self.by_words or self._LOOSE.search(text):
                parts.append(self.split(text))
            else:
                first, *words = text.split(" ")
                parts.append([first, *[" " + w for w in words]])
        known = self.words.values(set().union(*parts))
        return [b"".join(map(known.__getitem__, p)) for p in parts]


def decode(ids, token_bytes: dict[int, bytes]) -> bytes:
    return b"".join(map(token_bytes.__getitem__, ids))


def pack(ids: list[int]) -> bytes:
    """Ids as unsigned 32-bit integers, the lowest byte first."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack(data: bytes) -> array:
    found = array("I", data)
    if array("I", b"\1\0\0\0")[0] != 1:
        found.byteswap()
    return found


def _shared_ranks(file_name: str) -> dict[bytes, int]:
    with open(SparkFiles.get(file_name), "rb") as file:
        return read_ranks(file.read())


@lru_cache(1)
def _text_encoder(file_name: str, pattern: str) -> TextEncoder:
    return TextEncoder(BytePairEncoder(_shared_ranks(file_name)), pattern)


@lru_cache(1)
def _token_bytes(file_name: str) -> dict[int, bytes]:
    return {rank: token for token, rank in _shared_ranks(file_name).items()}


def _share(docs: DataFrame, ranks_path: str) -> str:
    """Send the rank file to all executors, also to those that join later; returns its name there."""
    docs.sparkSession.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rpartition("/")[2]


def _encoded(batches: Iterator[pa.RecordBatch], file_name: str, pattern: str) -> Iterator[pa.RecordBatch]:
    encoder = _text_encoder(file_name, pattern)
    for batch in batches:
        for start, stop in row_slices(batch["text"]):
            part = batch.slice(start, stop - start)
            yield pa.RecordBatch.from_arrays([part["doc"], pa.array(encoder.encode(part["text"].to_pylist()), pa.binary())], ["doc", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], token_bytes: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in row_slices(batch["ids"]):
            part = batch.slice(start, stop - start)
            texts = pa.array([decode(unpack(x.as_py()), token_bytes) for x in part["ids"]], pa.binary())
            yield pa.RecordBatch.from_arrays([part["doc"], part["ids"], texts], ["doc", "ids", "decoded"])


def encode_texts(
    docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", pattern: str = SPLIT_PATTERN, decoded: bool = False
) -> DataFrame:
    """(id, ids) of every text, with the ids packed into a binary column by ``pack``.

    With ``decoded`` also the bytes that the ids stand for, as ``decode_texts``
    gives them. Null counts as empty, and an empty text has no ids. Special
    tokens are not looked for. Repeated rows give repeated results; other columns
    are not read.
    """
    name, id_type = _share(docs, ranks_path), docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _encoded(batches, name, pattern)
        return _decoded(found, _text_encoder(name, pattern).encoder.token_bytes) if decoded else found

    rows = docs.select(F.col(id_column).alias("doc"), whole_text(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc {id_type}, ids binary{', decoded binary' if decoded else ''}").withColumnRenamed("doc", id_column)


def decode_texts(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id") -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that the packed ids stand for."""
    name, id_type = _share(encoded, ranks_path), encoded.schema[id_column].dataType.simpleString()
    rows = encoded.select(F.col(id_column).alias("doc"), "ids")
    found = rows.mapInArrow(lambda batches: _decoded(batches, _token_bytes(name)), f"doc {id_type}, ids binary, decoded binary")
    return found.withColumnRenamed("doc", id_column)
