"""Token counts of texts under a SentencePiece model, without a shuffle.

No piece of such a model reaches from a word over the white space after it, so
a text has as many tokens as its words have one by one. Most words are among a
few thousand frequent ones; their lengths are worked out once and sent to all
tasks. Other words are encoded where they occur and remembered by the worker.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import whole_text
from .hashing import row_slices

#: Rows that the frequent words are taken from. They only save work: counts are exact without them.
SAMPLE_ROWS = 5_000
FREQUENT_WORDS = 50_000
CACHED_WORDS = 200_000
MARK = "▁"
_SPACED = re.compile(" +[^ ]+| +")


@lru_cache(2)
def _model(file_name: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(file_name))


def by_words(model: sentencepiece.SentencePieceProcessor) -> bool:
    """True if a text can be encoded word by word: no piece crosses a word's end and texts are not rewritten."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return not any(MARK in p.lstrip(MARK) for p in pieces) and model.normalize(" ﬁ  Á ") == f"{MARK}{MARK}ﬁ{MARK}{MARK}Á{MARK}"


def words_of(text: str) -> list[str]:
    """Parts of a text that are encoded one by one; a space before a word belongs to its encoding."""
    text = text.replace(MARK, " ")
    if not text:
        return []
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [x[1:] for x in _SPACED.findall(" " + text)]


class WordLengths:
    """Number of tokens of each word: frequent ones from the start, others once met; forgotten when there are too many."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, frequent: dict[str, int]) -> None:
        self.model, self.frequent, self.known = model, frequent, dict(frequent)

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        words = [words_of(t) for t in texts]
        if len(self.known) >= len(self.frequent) + CACHED_WORDS:
            self.known = dict(self.frequent)
        missing = list(set().union(*words).difference(self.known))
        self.known.update(zip(missing, word_lengths(self.model, missing)))
        return [sum(map(self.known.__getitem__, w)) for w in words]


def word_lengths(model: sentencepiece.SentencePieceProcessor, words: list[str]) -> list[int]:
    """Tokens of each word; an empty one is the single space at the end of a text."""
    return [max(1, len(ids)) for ids in model.encode(words, num_threads=1)]


def count_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every text, without begin and end tokens.

    Null counts as empty; an empty text has no tokens. Control symbols within a
    text are ordinary characters. Repeated rows give repeated results; other
    columns are not read.
    """
    context = docs.sparkSession.sparkContext
    context.addFile(model_path)
    name, id_type = model_path.rstrip("/").rpartition("/")[2], docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc"), whole_text(text_column).alias("text"))

    def frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(w for t in batch["text"] for w in words_of(t.as_py()))
            found = [(w, n) for w, n in found.items() if n > 1 and len(w) < 100]
            yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in found], pa.string()), "n": pa.array([n for _, n in found], pa.int64())})

    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    sample = rows.where(F.pmod(F.xxhash64("doc", F.octet_length("text")), F.lit(1_000_000)) < share * 1_000_000)
    seen = Counter()
    for word, n in sample.mapInArrow(frequent_words, "word string, n bigint").toLocalIterator():
        seen[word] += n
    model = _model(name)
    separable = by_words(model)
    words = [w for w, _ in seen.most_common(FREQUENT_WORDS)] if separable else []
    frequent = context.broadcast(dict(zip(words, word_lengths(model, words))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(name)
        lengths = WordLengths(model, frequent.value)
        for batch in batches:
            found = []
            for start, stop in row_slices(batch["text"]):
                texts = batch["text"].slice(start, stop - start).to_pylist()
                found += lengths.count(texts) if separable else [len(ids) for ids in model.encode(texts, num_threads=1)]
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["n_bytes"], pa.array(found, pa.int64())], ["doc", "n_bytes", "n_tokens"])

    sized = rows.select("doc", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(count, f"doc {id_type}, n_bytes bigint, n_tokens bigint").withColumnRenamed("doc", id_column)
