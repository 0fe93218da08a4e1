"""Quality rules as a short-circuit cascade.

A document is rejected as soon as one rule fails it, and later rules never see
it. Which rule goes first does not change the verdict, only the work, so the
order is chosen by measurement: every rule runs over a bounded sample, and
rules are sorted by the share of texts they reject per second they take.

Nulls and repeats: a null text counts as empty and is rejected for having too
few words. Repeated rows get equal verdicts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlytics.llm import textscan
from songlytics.llm.tables import corpus_table

REPEAT_WINDOW = 8
SAMPLE_ROWS = 400
SAMPLE_TEXT_BYTES = 100_000
SYMBOLS = textscan.byte_table(set(b"#*$%&|<>"))
SHOUTS = textscan.byte_table(set(b"!"))


class Measures:
    """Measures of a run of texts, each computed when a rule first asks for it."""

    def __init__(self, texts: textscan.Texts) -> None:
        self.texts = texts

    def rows(self, chosen: np.ndarray) -> Measures:
        """The same measures for the texts marked in ``chosen``."""
        return self if chosen.all() else Measures(self.texts.rows(chosen))

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        sums = np.append(0, np.cumsum(marked))
        return sums[self.texts.offsets[1:]] - sums[self.texts.offsets[:-1]]

    @cached_property
    def words(self) -> textscan.Words:
        return textscan.find_words(self.texts, textscan.NOT_BLANK)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.first)

    @cached_property
    def word_chars(self) -> np.ndarray:
        data = self.texts.data
        return self.count(textscan.NOT_BLANK[data] & textscan.code_points(data))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(SYMBOLS[self.texts.data])

    @cached_property
    def n_shouts(self) -> np.ndarray:
        return self.count(SHOUTS[self.texts.data])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text its lines that hold a word, and how many of them repeat an earlier one."""
        data, offsets = self.texts.data, self.texts.offsets
        breaks = np.flatnonzero(data == 0x0A)
        starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
        starts = starts[starts < len(data)]
        following = np.append(starts[1:], len(data))
        ends = following - (data[following - 1] == 0x0A)
        filled = np.append(0, np.cumsum(textscan.NOT_BLANK[data]))
        worded = filled[ends] > filled[starts]
        starts, ends = starts[worded], ends[worded]
        owner = np.searchsorted(offsets, starts, side="right") - 1
        order = np.lexsort((hashes := textscan.span_hashes(data, starts, ends), owner))
        hashes, sorted_owner = hashes[order], owner[order]
        again = (hashes[1:] == hashes[:-1]) & (sorted_owner[1:] == sorted_owner[:-1])
        size = len(self.texts)
        return np.bincount(owner, minlength=size), np.bincount(sorted_owner[1:][again], minlength=size)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return textscan.span_hashes(self.texts.data, self.words.starts, self.words.ends)

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """Words equal to the word before them in their text."""
        same = np.append(False, self.word_hashes[1:] == self.word_hashes[:-1])[:len(self.word_hashes)]
        first = self.words.first
        same[first[:-1][self.n_words > 0]] = False
        sums = np.append(0, np.cumsum(same))
        return sums[first[1:]] - sums[first[:-1]]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside windows of eight that occur more than once in their text."""
        first = self.words.first
        windows = textscan.window_hashes(self.word_hashes, REPEAT_WINDOW)
        out = np.zeros(len(self.texts), np.int64)
        for i in np.flatnonzero(self.n_words > REPEAT_WINDOW):
            own = windows[first[i]:first[i + 1] - REPEAT_WINDOW + 1]
            ordered = np.sort(own)
            again = ordered[1:][ordered[1:] == ordered[:-1]]
            if len(again):
                found = np.flatnonzero(np.isin(own, again))
                out[i] = REPEAT_WINDOW + np.minimum(np.diff(found), REPEAT_WINDOW).sum()
        return out


@dataclass(frozen=True)
class Rule:
    """``fails`` marks the texts that the rule rejects."""

    name: str
    fails: Callable[[Measures], np.ndarray]


#: Rules that hold for every corpus.
BASE_RULES = (
    Rule("too_few_words", lambda m: m.n_words < 20),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
)
#: Signs of markup, lists and shouting, which running prose stays well below.
STYLE_RULES = (
    Rule("symbols", lambda m: 5 * m.n_symbols > m.n_words),
    Rule("shouting", lambda m: 5 * m.n_shouts > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.lines[1] > m.lines[0]),
    Rule("stuttering", lambda m: 5 * m.n_stutters > m.n_words),
    Rule("word_length", lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words)),
)


def passes(measures: Measures, rules: tuple[Rule, ...]) -> np.ndarray:
    """Apply ``rules`` in order, each only to the texts that passed those before."""
    alive = np.ones(len(measures.texts), bool)
    for rule in rules:
        if not len(measures.texts):
            break
        good = ~rule.fails(measures)
        alive[np.flatnonzero(alive)[~good]] = False
        measures = measures.rows(good)
    return alive


def cheapest_first(df: DataFrame, text_col: str, rules: tuple[Rule, ...],
                   sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """``rules`` by rejections per second, measured on at most ``sample_rows`` texts.

    Texts above ``SAMPLE_TEXT_BYTES`` are not measured, so the sample fits in
    the driver; the rules themselves still judge every text whole.
    """
    texts = df.select(F.col(text_col).cast("string").alias("body")).where(F.octet_length("body") <= SAMPLE_TEXT_BYTES)
    sample = texts.sample(0.1, seed=1).limit(sample_rows).toArrow().column(0)
    chunks = [texts for _, _, texts in textscan.text_chunks(sample)]
    if not chunks:
        return rules

    def worth(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sum(int(rule.fails(Measures(texts)).sum()) for texts in chunks)
        return rejected / max(time.perf_counter() - began, 1e-9)

    return tuple(sorted(rules, key=worth, reverse=True))


def quality_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, the measures, ``base_failed`` and ``kept``.

    Measures are reported for every text, rejected or not; the style rules run
    as a cascade over the texts that pass the base rules.
    """
    rules = cheapest_first(df, text_col, STYLE_RULES)
    rows = df.select(F.col(id_col), F.col(text_col).cast("string").alias("body"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = T.StructType([rows.schema[0], *[T.StructField(n, T.LongType()) for n in names],
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in textscan.text_chunks(batch.column(1)):
                m = Measures(texts)
                failed = BASE_RULES[0].fails(m) | BASE_RULES[1].fails(m)
                kept = ~failed
                kept[kept] = passes(m.rows(kept), rules)
                columns = [m.n_words, m.word_chars, m.n_symbols, m.lines[1], m.n_repeat_words]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), *[pa.array(c.astype(np.int64)) for c in columns],
                     pa.array(failed), pa.array(kept)], names=schema.names)

    return rows.mapInArrow(measure, schema)


def keep_good(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` without the rows whose text fails a rule, its columns unchanged."""
    rules = cheapest_first(df, text_col, BASE_RULES + STYLE_RULES)
    at = df.columns.index(text_col)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in textscan.text_chunks(batch.column(at)):
                yield batch.slice(start, stop - start).filter(pa.array(passes(Measures(texts), rules)))

    return df.mapInArrow(select, df.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(corpus_table(spark, data_dir, "documents"))
