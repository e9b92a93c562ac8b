"""Spelling variants of a vocabulary: each word with the more frequent word one edit away from it.

Letters are first mapped to a few symbols. Words one edit apart then have reduced forms that are equal or one
edit apart, and over so few symbols the whole one-edit neighbourhood of a reduced word is short enough to be
written out. Joined with the reduced vocabulary it gives candidates, which the original words confirm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.llm import tables

LETTERS = [*map(chr, range(ord("a"), ord("z") + 1)), *map(chr, range(0xC0, 0x100))]
RUN = re.compile("[a-zÀ-ÿ]+")
HELD_WORDS = 500_000
HELD_CODES = 1 << 20

# Odd, so that it has an inverse modulo 2**64 and a code can be shifted both ways.
BASE = 0x9E3779B97F4A7C15


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): the words of all texts, A-Z in lower case, with their number of occurrences.

    A word is an unbroken run of letters from a-z and U+00C0 to U+00FF. Null texts have none. Tasks add up
    counts before the shuffle and hand them on when they hold HELD_WORDS words.
    """
    def handed_on(counts: Counter) -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                # On bytes, lower() changes A-Z only.
                counts.update(RUN.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) >= HELD_WORDS:
                    yield handed_on(counts)
                    counts.clear()
        yield handed_on(counts)

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _symbols(reduced: list[str]) -> np.ndarray:
    """Reduced words of one length as rows of symbol numbers from 1."""
    return np.frombuffer("".join(reduced).encode(), np.uint8).reshape(len(reduced), -1).astype(np.uint64) - np.uint64(96)


def _powers(length: int) -> np.ndarray:
    out = np.full(length + 1, BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def codes(symbols: np.ndarray) -> np.ndarray:
    """A 64-bit number for each row: its symbols as digits to BASE, the first one lowest."""
    return (symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


def neighbourhoods(symbols: np.ndarray, alphabet: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, code) of every sequence that equals a row or is one deletion, replacement or insertion away from it.

    A code is a sum over places, so each neighbour's code follows from the sums left and right of the edit.
    """
    rows, length = symbols.shape
    power = _powers(length)
    inverse = np.uint64(pow(BASE, -1, 2 ** 64))
    upto = np.zeros((rows, length + 1), np.uint64)
    np.cumsum(symbols * power[:-1], axis=1, out=upto[:, 1:])
    rest = upto[:, -1:] - upto
    found = [upto[:, -1:], upto[:, :-1] + rest[:, 1:] * inverse]
    for symbol in np.arange(1, alphabet + 1, dtype=np.uint64):
        found += [upto[:, :-1] + symbol * power[:-1] + rest[:, 1:], upto + symbol * power + rest * np.uint64(BASE)]
    near = np.sort(np.concatenate(found, axis=1), axis=1)
    new = np.ones(near.shape, bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    return np.nonzero(new)[0], near[new]


def _by_length(words: list[str], alphabet: int) -> Iterator[np.ndarray]:
    """Positions of words of equal length, in portions with about HELD_CODES neighbours at most (one word at least)."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        places = np.nonzero(lengths == length)[0]
        step = max(1, HELD_CODES // int((2 * alphabet + 1) * (length + 1)))
        for i in range(0, len(places), step):
            yield places[i:i + step]


def _coded(vocabulary: DataFrame, alphabet: int) -> DataFrame:
    """``vocabulary`` (word, n) with the reduced word and its code, stored."""
    reduced = F.translate("word", "".join(LETTERS), "".join(chr(97 + i % alphabet) for i in range(len(LETTERS))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(2).to_pylist()
            out = np.zeros(len(words), np.uint64)
            for places in _by_length(words, alphabet):
                out[places] = codes(_symbols([words[i] for i in places]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out.view(np.int64))], ["word", "n", "reduced", "code"])

    return tables.stored(vocabulary.select("word", "n", reduced.alias("reduced"))
                         .mapInArrow(add, "word string, n long, reduced string, code long"))


def _near_codes(reduced: DataFrame, alphabet: int) -> DataFrame:
    """(code, near_code): the one-edit neighbourhood of each reduced word, itself included."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, own = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for places in _by_length(words, alphabet):
                row, near = neighbourhoods(_symbols([words[i] for i in places]), alphabet)
                yield pa.RecordBatch.from_arrays([pa.array(own[places][row]), pa.array(near.view(np.int64))],
                                                 ["code", "near_code"])

    return reduced.mapInArrow(spread, "code long, near_code long")


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` with the last word that is reached from each word by following forms.

    Every step leads to a word at least twice as frequent, so chains are short and end. A round lets each
    word look where its current target points, which halves what is left of all chains.
    """
    known = tables.stored(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        further = known.where("word != root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        known = tables.stored(known.join(further, "root", "left")
                              .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if known.where("moved").isEmpty():
            return forms.join(known.select("word", "root"), "word")
        known = known.drop("moved")


def spelling_variants(vocabulary: DataFrame, alphabet: int = 6, ratio: int = 2) -> DataFrame:
    """One row per word of ``vocabulary`` (word, n): word, form, root, n, n_near, form_n.

    Words are near when one inserted, deleted or replaced letter turns one into the other; n_near counts the
    near words. The form is the most frequent of them (ties: the first in code-point order) if it occurs at
    least ``ratio`` times as often as the word, else null. The root is found by following forms to the last;
    a word without a form is its own root. ``vocabulary`` holds each word once, made of the letters in LETTERS,
    with a count above 0; an empty one gives no rows. ``alphabet`` is the number of symbols that letters are
    reduced to: more of them mean longer neighbourhoods and fewer candidates.
    """
    words = _coded(vocabulary, alphabet)
    near = words.select(F.col("code").alias("near_code"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    candidates = (_near_codes(words.select("reduced", "code").distinct(), alphabet)
                  .join(near, "near_code").drop("near_code").join(words.select("code", "word", "n"), "code"))
    edits = F.levenshtein("word", "near", 1)
    # Every word meets itself, without an edit, and so keeps its row.
    best = F.min(F.when(F.col("edits") == 1, F.struct((-F.col("near_n")).alias("a"), F.col("near").alias("b"))))
    found = (candidates.withColumn("edits", edits).where("edits >= 0").groupBy("code", "word", "n")
             .agg(F.count_if(F.col("edits") == 1).alias("n_near"), best.alias("best")))
    good = -F.col("best.a") >= ratio * F.col("n")
    forms = tables.stored(found.select("word", F.when(good, F.col("best.b")).alias("form"), "n", "n_near",
                                       F.when(good, -F.col("best.a")).alias("form_n")))
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
