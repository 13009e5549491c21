"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of character 4-grams. Texts
are lower-cased and everything but letters becomes a single space. A 4-gram is
one 64-bit integer, 16 bits a character; models are arrays sorted by scrambled
4-grams, searched through an index of their leading bits. A text goes to the
language with the lowest cross-entropy a character. It is rejected if that is
higher than nearly all training texts of the language reach at that length,
each measured with models of the other half of the texts, as a new text would be.

All 4-grams of the texts that the models are fitted on are kept. Models that are too large for one
worker are cut into parts by the two middle letters of the 4-grams: contexts and
shorter n-grams that a 4-gram falls back to share them. Workers then hold one
part at a time and add up what each part gives for a text.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import cut_lineage, whole_text
from .hashing import mix, row_slices

ORDER = 4
SPACE = 32
SLICE_CHARS = 1 << 17
#: Most texts of a language that its model is fitted on, about; languages with fewer keep all.
FIT_TEXTS = 100_000
#: Numbers in one part of the models; a 4-gram has one for each language and about four more.
PART_NUMBERS = 12_000_000
#: Ranks of percentiles are right to one part in so many.
RANKS = 20_000
#: Cross-entropy, in nats a character, over which nothing passes as a language whose texts are all in one half; unseen letters take twice as much.
UNMEASURED_LIMIT = 8 * np.log(2)
#: Length from which a longer text has no more reliable cross-entropy.
STEADY_CHARS = 400
UNDETERMINED = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point its 16-bit letter, or a space. Letters beyond 16 bits share one in each block of 256."""
    table = np.full(0x110000, SPACE, np.uint16)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    table[letters] = np.where(letters < 0x10000, letters, 0xE000 + (letters >> 8) % 0x1900)
    return table


def characters(text: str) -> np.ndarray:
    """Letters and single spaces, with one space before and after; empty without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-" + sys.byteorder[0] + "e", "replace"), np.uint32)
    letters = _letters()[codes]
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != SPACE) | (letters[:-1] != SPACE)
    letters = letters[keep]
    start, stop = int(len(letters) > 0 and letters[0] == SPACE), len(letters)
    stop -= int(stop > start and letters[stop - 1] == SPACE)
    return np.pad(letters[start:stop], 1, constant_values=SPACE) if stop > start else letters[:0]


def grams(letters: np.ndarray) -> np.ndarray:
    """The 4-gram that ends at each character but the first; before the text are zeros."""
    padded = np.concatenate([np.zeros(ORDER - 2, np.uint16), letters]).astype(np.uint64)
    out = np.zeros(max(0, len(letters) - 1), np.uint64)
    for k in range(ORDER):
        out = (out << np.uint64(16)) | padded[k : k + len(out)]
    return out


def middle(gram: np.ndarray) -> np.ndarray:
    """The two middle letters of each 4-gram, the later one first."""
    letter = np.uint64(0xFFFF)
    return ((gram >> np.uint64(16) & letter) << np.uint64(16)) | (gram >> np.uint64(32) & letter)


def _pieces(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """4-grams of several texts at a time, with the position of the text of each."""
    held, owners, size = [], [], 0
    for i, text in enumerate(texts):
        letters = characters(text or "")
        for start in range(0, max(0, len(letters) - 1), SLICE_CHARS):
            before = min(start, ORDER - 2)
            held.append(grams(letters[start - before : start + SLICE_CHARS + 1])[before:])
            owners.append(np.full(len(held[-1]), i))
            size += len(held[-1])
            if size >= SLICE_CHARS:
                yield np.concatenate(held), np.concatenate(owners)
                held, owners, size = [], [], 0
    if held:
        yield np.concatenate(held), np.concatenate(owners)


class HashedArray:
    """Rows of numbers, found by an integer key."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray) -> None:
        hashed = mix(keys)
        order = np.argsort(hashed)
        self.hashes, self.rows = hashed[order], rows[order]
        self.bits = max(1, int(len(keys)).bit_length())
        self.index = np.searchsorted(self.hashes >> np.uint64(64 - self.bits), np.arange(1 << self.bits)).astype(np.int64)
        self.hashes = np.append(self.hashes, np.uint64(2**64 - 1))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        hashed = mix(keys)
        at = self.index[hashed >> np.uint64(64 - self.bits)]
        behind = np.flatnonzero(self.hashes[at] < hashed)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashed[behind]]
        at[(self.hashes[at] != hashed) | (at == len(self.rows))] = -1
        return at


def discount_for(once: int, twice: int) -> float:
    """What Kneser-Ney smoothing takes off each count, from how many n-grams occur once and twice."""
    return once / (once + 2 * twice) if once and twice else 0.5


Counts = tuple[np.ndarray, np.ndarray, np.ndarray]


class LanguageModels:
    """Interpolated Kneser-Ney models that share their tables, a column for each language.

    For a part of the models, ``shorter`` has the counts of n-grams by length
    that don't follow from the part's 4-grams, and ``discounts`` those of all parts.
    """

    def __init__(self, languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray, shorter: dict[int, Counts] | None = None, discounts: dict[int, float] | None = None) -> None:
        width = len(languages)
        levels = [(language, gram, count.astype(np.float64))]
        for length in range(ORDER - 1, 0, -1):
            if shorter and length in shorter:
                language, gram, count = shorter[length]
            else:
                # in shorter n-grams, count the different characters before them
                pairs = np.unique(np.stack([language.astype(np.uint64), gram & np.uint64((1 << 16 * length) - 1)]), axis=1, return_counts=True)
                language, gram, count = pairs[0][0].astype(np.int64), pairs[0][1], pairs[1]
            levels.append((language, gram, count.astype(np.float64)))
        self.tables: list[HashedArray] = []
        self.backoffs: list[HashedArray] = []
        self.floor = np.full(width, -np.log(1 << 16), np.float32)
        for language, gram, count in reversed(levels):
            discount = discounts[len(self.tables) + 1] if discounts else discount_for((count == 1).sum(), (count == 2).sum())
            contexts, context_of = np.unique(gram >> np.uint64(16), return_inverse=True)
            totals, kinds = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
            np.add.at(totals, (context_of, language), count)
            np.add.at(kinds, (context_of, language), 1)
            weight = np.where(totals > 0, discount * kinds / np.maximum(totals, 1e-9), 1.0)
            unique, place = np.unique(gram, return_inverse=True)
            own = np.zeros((len(unique), width))
            own[place, language] = np.maximum(count - discount, 0) / totals[context_of, language]
            _, first = np.unique(place, return_index=True)
            lower = np.exp(self.log_probabilities(unique & np.uint64((1 << 16 * len(self.tables)) - 1)))
            both = own + weight[context_of[first]] * lower
            self.backoffs.append(HashedArray(contexts, np.log(weight).astype(np.float32)))
            self.tables.append(HashedArray(unique, np.log(both).astype(np.float32)))

    def log_probabilities(self, gram: np.ndarray, levels: int | None = None) -> np.ndarray:
        """Log probability of each n-gram's last character after the others, for each language."""
        level = len(self.tables) if levels is None else levels
        if not level:
            return np.broadcast_to(self.floor, (len(gram), len(self.floor))).copy()
        gram = gram & np.uint64((1 << 16 * level) - 1)
        at = self.tables[level - 1].find(gram)
        out = self.tables[level - 1].rows[at]
        missing = np.flatnonzero(at < 0)
        if len(missing):
            context = self.backoffs[level - 1].find(gram[missing] >> np.uint64(16))
            weight = np.where(context[:, None] < 0, 0, self.backoffs[level - 1].rows[context])
            out[missing] = weight + self.log_probabilities(gram[missing], level - 1)
        return out


class LanguageIdentifier:
    """Names the language of texts, with models in one or more parts.

    A part has the 4-grams whose middle letters are in a range, given by its
    first number and the one after its last.
    """

    def __init__(self, languages: list[str], parts: list[tuple[int, int, Broadcast]]) -> None:
        self.languages, self.parts = languages, parts
        self.limits = np.zeros(len(languages))
        self.usual = np.full(len(languages), UNMEASURED_LIMIT)

    def _models(self, sent: Broadcast) -> LanguageModels:
        # a broadcast keeps its value once read; of several parts, only one may be in memory
        path = getattr(sent, "_path", None)
        return sent.load_from_path(path) if path and len(self.parts) > 1 else sent.value

    def measure(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy a character for each text and language, and the number of characters."""
        total, lengths = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        models = None
        for first, end, sent in self.parts:
            del models
            models = self._models(sent)
            for gram, owner in _pieces(texts):
                if len(self.parts) > 1:
                    letters = middle(gram)
                    inside = (letters >= first) & (letters < end)
                    gram, owner = gram[inside], owner[inside]
                if len(gram):
                    starts = np.flatnonzero(np.diff(owner, prepend=-1))
                    total[owner[starts]] -= np.add.reduceat(models.log_probabilities(gram), starts, axis=0)
                    lengths += np.bincount(owner, minlength=len(texts))
        return total / np.maximum(lengths, 1)[:, None], lengths

    def excess(self, entropy: np.ndarray, best: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How far texts lie above the usual cross-entropy, in units that don't depend on length."""
        return (entropy - self.usual[best]) * np.sqrt(np.minimum(lengths, STEADY_CHARS))

    def predict(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """Language, score (its probability among the languages) and whether the text is rejected."""
        if not self.languages:
            return {"lang_pred": np.full(len(texts), UNDETERMINED, object), "score": np.zeros(len(texts)), "rejected": np.ones(len(texts), bool)}
        entropy, lengths = self.measure(texts)
        best = entropy.argmin(1)
        least = entropy.min(1)
        score = 1 / np.exp(np.minimum(0, least[:, None] - entropy) * np.minimum(lengths, STEADY_CHARS)[:, None]).sum(1)
        empty = lengths == 0
        rejected = empty | (self.excess(least, best, lengths) > self.limits[best])
        return {"lang_pred": np.where(empty, UNDETERMINED, np.array(self.languages, object)[best]), "score": np.where(empty, 0, score), "rejected": rejected}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, half, gram, n) of each batch."""
    for batch in batches:
        groups: dict[tuple[str, int], list[int]] = {}
        for i, (language, code) in enumerate(zip(batch["lang"].to_pylist(), batch["code"].to_pylist())):
            groups.setdefault((language, code & 1), []).append(i)
        for (language, half), rows in groups.items():
            kept, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
            for gram, _ in _pieces(batch["text"][i].as_py() for i in rows):
                new, n = np.unique(gram, return_counts=True)
                kept, place = np.unique(np.concatenate([kept, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
            names, halves = pa.array([language] * len(kept), pa.string()), pa.array(np.full(len(kept), half))
            yield pa.RecordBatch.from_arrays([names, halves, pa.array(kept.view(np.int64)), pa.array(counts)], ["lang", "half", "gram", "n"])


def _fit(counted: DataFrame, part_numbers: int) -> LanguageIdentifier:
    """Models of all counted 4-grams (lang, gram, n), in as many parts as their size needs."""
    context = counted.sparkSession.sparkContext
    different = {r["lang"]: r["count"] for r in counted.groupBy("lang").count().collect()}
    languages = sorted(different)
    parts = math.ceil(sum(different.values()) * (len(languages) + ORDER) / part_numbers)

    def arrays(counts: DataFrame) -> Counts:
        table = counts.select("lang", "gram", "n").toArrow()
        number = np.searchsorted(np.array(languages, object), table["lang"].to_numpy())
        return number, table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy()

    if parts <= 1:
        whole = [(0, 1 << 32, context.broadcast(LanguageModels(languages, *arrays(counted))))] if languages else []
        return LanguageIdentifier(languages, whole)

    levels = {ORDER: counted}
    for length in range(ORDER - 1, 0, -1):
        ending = F.col("gram").bitwiseAND(F.lit((1 << 16 * length) - 1))
        levels[length] = cut_lineage(levels[length + 1].groupBy("lang", ending.alias("gram")).agg(F.count("*").alias("n")))
    discounts = {k: discount_for(*v.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()) for k, v in levels.items()}
    letter = lambda place: F.shiftright("gram", 16 * place).bitwiseAND(F.lit(0xFFFF))
    letters = F.shiftleft(letter(1), 16) + letter(2)
    marks = counted.agg(F.percentile_approx(letters, [i / parts for i in range(1, parts)], max(10_000, 10 * parts))).first()[0]
    bounds = [0, *sorted(set(marks) - {0}), 1 << 32]
    single, sent = arrays(levels[1]), []
    for first, end in zip(bounds[:-1], bounds[1:]):
        inside = arrays(counted.where((letters >= first) & (letters < end)))
        pairs = arrays(levels[2].where(letter(1).between(first >> 16, (end - 1) >> 16)))
        sent.append((first, end, context.broadcast(LanguageModels(languages, *inside, {2: pairs, 1: single}, discounts))))
    return LanguageIdentifier(languages, sent)


def _fitted_rows(rows: DataFrame, fit_texts: int) -> DataFrame:
    """All rows of languages with up to ``fit_texts``, and about as many, drawn evenly, of each larger one."""
    large = rows.groupBy("lang").agg(F.count("*").alias("n")).where(F.col("n") > fit_texts)
    # each of these languages has more rows than the bound, so there can't be many
    return rows.join(F.broadcast(large), "lang", "left").where(F.rand(1) * F.coalesce("n", F.lit(0)) < fit_texts).drop("n")


def train_language_models(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", fit_texts: int = FIT_TEXTS, part_numbers: int = PART_NUMBERS, rejected_share: float = 0.0005) -> LanguageIdentifier:
    """Fit a model for each language on rows that have one, at most about ``fit_texts`` of each.

    All 4-grams of these texts count. ``part_numbers`` bounds the memory that the
    models take at a time and doesn't change results. The limit for rejection is
    set so that about ``rejected_share`` of a language's different training texts
    would lie over it, with as much again added to it.
    """
    rows = docs.select(whole_text(text_column).alias("text"), F.col(lang_column).alias("lang")).where("lang is not null")
    rows = _fitted_rows(rows, fit_texts).withColumn("code", F.xxhash64("text"))
    counted = rows.mapInArrow(_count, "lang string, half bigint, gram bigint, n bigint").groupBy("lang", "gram")
    counted = cut_lineage(counted.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("half")).alias("odd")))
    models = _fit(counted, part_numbers)
    if not models.languages:
        return models
    even = counted.select("lang", "gram", (F.col("n") - F.col("odd")).alias("n")).where("n > 0")
    odd = counted.select("lang", "gram", F.col("odd").alias("n")).where("n > 0")
    others = [_fit(odd, part_numbers), _fit(even, part_numbers)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = batch["code"].to_numpy() & 1
            for half, other in enumerate(others):
                place = {language: i for i, language in enumerate(other.languages)}
                own = np.array([place.get(language, -1) for language in batch["lang"].to_pylist()], np.int64)
                kept = np.flatnonzero((halves == half) & (own >= 0))
                part, own = batch.take(pa.array(kept)), own[kept]
                for start, stop in row_slices(part["text"]):
                    rows = part.slice(start, stop - start)
                    entropy, lengths = other.measure(rows["text"].to_pylist())
                    found = pa.array(entropy[np.arange(len(rows)), own[start:stop]])
                    yield pa.RecordBatch.from_arrays([rows["lang"], rows["code"], found, pa.array(lengths)], ["lang", "code", "entropy", "length"])

    measured = rows.mapInArrow(measure, "lang string, code bigint, entropy double, length bigint").where("length > 0")
    # copies of a text count once
    measured = cut_lineage(measured.groupBy("lang", "code", "length").agg(F.min("entropy").alias("entropy")))
    usual = measured.groupBy("lang").agg(F.percentile_approx("entropy", 0.5, RANKS).alias("usual"))
    excess = (F.col("entropy") - F.col("usual")) * F.sqrt(F.least("length", F.lit(STEADY_CHARS)))
    limits = measured.join(F.broadcast(usual), "lang").groupBy("lang").agg(F.first("usual").alias("usual"), F.percentile_approx(excess, 1 - rejected_share, RANKS).alias("excess"))
    for row in limits.collect():
        i = models.languages.index(row["lang"])
        models.usual[i], models.limits[i] = row["usual"], 2 * max(1.0, row["excess"])
    for _, _, sent in others[0].parts + others[1].parts:
        sent.unpersist()
    return models


def _predict_slices(models: LanguageIdentifier, column: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    for start, stop in row_slices(column):
        yield models.predict(column.slice(start, stop - start).to_pylist())


def identify_languages(docs: DataFrame, models: LanguageIdentifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id, lang_pred, score and rejected.

    Null texts and texts without letters get ``und`` with a score of 0 and are
    rejected. Of equally likely languages the first by name is taken. Repeated
    rows give repeated results; other columns of ``docs`` are not read.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    types = {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for found in _predict_slices(models, batch["text"]):
                ids = batch["doc"].slice(done, len(found["score"]))
                done += len(ids)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(found[n], t) for n, t in types.items())], ["doc", *types])

    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    return rows.mapInArrow(predict, f"doc {id_type}, lang_pred string, score double, rejected boolean").withColumnRenamed("doc", id_column)


def is_rejected(models: LanguageIdentifier, text: Column) -> Column:
    """True for texts that ``identify_languages`` rejects, as a column to filter by."""

    @F.arrow_udf("boolean")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([bool(x) for found in _predict_slices(models, texts) for x in found["rejected"]], pa.bool_())

    return judge(text)
