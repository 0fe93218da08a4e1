"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical) that holds at least ``MIN_PERIODS`` periods and
``MIN_WORDS`` words and that no neighbouring word extends. Generated pages and
broken crawls are full of them.

Every run contains two grid places of its period, so it is enough to look at
every third period or so: the two words there must agree, and the longest
common extensions to both sides give the run's borders. Extensions come from a
difference cover. Only suffixes at places whose number modulo ``MODULUS`` is in
``COVER`` are sorted. For any two places some shift below ``MODULUS`` leads both
to sorted ones, so an extension takes a few word comparisons, a range minimum
over the common prefixes of the sorted suffixes, and a few comparisons more.

Nulls and odd rows: a null or blank text has no words and no runs; its
collapsed text is empty. Repeated rows and ids are reported row by row. Texts
are worked on whole, a few megabytes of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlytics.llm import textscan

MIN_WORDS, MIN_PERIODS = 6, 4
#: Every difference modulo 13 is the difference of two of these numbers.
MODULUS, COVER = 13, (0, 1, 3, 9)


def _shifts() -> np.ndarray:
    """For two places modulo ``MODULUS``, the smallest shift that takes both into ``COVER``."""
    return np.array([[next(s for s in range(MODULUS) if {(i + s) % MODULUS, (j + s) % MODULUS} <= set(COVER))
                      for j in range(MODULUS)] for i in range(MODULUS)])


_SHIFTS = _shifts()


class Extensions:
    """How many symbols agree from two different places of a sequence on.

    The last symbol of the sequence must occur nowhere else, so that no two
    suffixes agree up to the end.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = np.append(symbols, np.zeros(2 * MODULUS, np.uint64))
        blocks = textscan.window_hashes(self.symbols, MODULUS)[:len(symbols)]
        groups = [np.arange(r, len(symbols), MODULUS) for r in COVER]
        self.first = np.zeros(MODULUS, np.int64)
        self.first[list(COVER)] = np.append(0, np.cumsum([len(g) for g in groups]))[:-1]
        levels = self._sorted_blocks(blocks[np.concatenate(groups)])
        self.rank = levels[-1]
        self.minima = self._range_minima(levels)

    @staticmethod
    def _sorted_blocks(blocks: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 1, 2, 4, ... blocks, until all differ."""
        levels = [np.unique(blocks, return_inverse=True)[1]]
        size = len(blocks)
        while levels[-1].max(initial=0) + 1 < size:
            ahead = np.minimum(np.arange(size) + (1 << len(levels) - 1), size - 1)
            both = levels[-1] * size + levels[-1][ahead]
            levels.append(np.unique(both, return_inverse=True)[1])
        return levels

    @staticmethod
    def _range_minima(levels: list[np.ndarray]) -> list[np.ndarray]:
        """Blocks shared by neighbours in sorted order, and their minima over 2, 4, ... neighbours."""
        order = np.argsort(levels[-1])
        left, right = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(left), np.int64)
        for k in range(len(levels) - 2, -1, -1):
            same = np.flatnonzero(levels[k][left] == levels[k][right])
            for side in (left, right):
                side[same] += 1 << k
            shared[same] += 1 << k
        tables = [shared]
        while len(tables[-1]) > 1 << len(tables) - 1:
            half = 1 << len(tables) - 1
            tables.append(np.minimum(tables[-1][:-half], tables[-1][half:]))
        return tables

    def _compare(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Symbols that agree from ``i`` and ``j`` on, up to ``limit`` (at most ``MODULUS``)."""
        agree = np.zeros(len(i), np.int64)
        active = np.arange(len(i))
        for k in range(MODULUS):
            active = active[limit[active] > k]
            active = active[self.symbols[i[active] + k] == self.symbols[j[active] + k]]
            if not len(active):
                break
            agree[active] += 1
        return agree

    def _blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whole blocks that two sampled suffixes share."""
        a, b = (self.rank[self.first[p % MODULUS] + p // MODULUS] for p in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(i), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k))])
        return out

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        shift = _SHIFTS[i % MODULUS, j % MODULUS]
        agree = self._compare(i, j, shift)
        on = np.flatnonzero(agree == shift)
        i, j = i[on] + shift[on], j[on] + shift[on]
        whole = MODULUS * self._blocks(i, j)
        agree[on] += whole + self._compare(i + whole, j + whole, np.full(len(on), MODULUS))
        return agree


def _grid(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and period of every grid place of texts with ``lengths`` words."""
    periods = np.where(lengths >= MIN_WORDS, np.maximum(lengths // MIN_PERIODS, 1), 0)
    text = np.repeat(np.arange(len(lengths)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(MIN_WORDS, MIN_PERIODS * period) - period
    places = -(-(lengths[text] - period) // step)
    nth = np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places)
    return np.repeat(text, places), nth * np.repeat(step, places), np.repeat(period, places)


def find_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start word, length and period of all runs, by text, start and period.

    ``hashes`` holds the words of several texts; those of text ``i`` are
    ``first[i]`` to ``first[i + 1]``.
    """
    lengths = np.diff(first)
    breaks = textscan.mix(np.arange(len(first), dtype=np.uint64) + np.uint64(1 << 40))
    symbols = np.insert(hashes, first, breaks)
    begin = first[:-1] + np.arange(len(lengths)) + 1
    text, place, period = _grid(lengths)
    left = begin[text] + place
    equal = np.flatnonzero(symbols[left] == symbols[left + period])
    if not len(equal):
        return (np.zeros(0, np.int64),) * 4
    text, period, left = text[equal], period[equal], left[equal]
    last = len(symbols) - 1
    end = left + period + Extensions(symbols)(left, left + period)
    start = left + 1 - Extensions(symbols[::-1])(last - left - period, last - left)
    found = np.flatnonzero(end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period))
    # A run is also periodic in multiples of its period; the smallest one counts.
    runs = np.unique(np.stack([start[found], end[found], period[found], text[found]], axis=1), axis=0)
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    start, end, period, text = runs.T
    return text, start - begin[text], end - start, period


def _joined(texts: textscan.Texts, words: textscan.Words, keep: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by single blanks."""
    kept = np.flatnonzero(keep)
    owner = np.searchsorted(words.first, kept, side="right") - 1
    blank = np.append(owner[1:] == owner[:-1], False)[:len(kept)]
    starts, sizes = words.starts[kept], words.ends[kept] - words.starts[kept]
    total = sizes + blank
    before = np.cumsum(total) - total
    source = np.arange(total.sum()) + np.repeat(starts - before, total)
    out = np.append(texts.data, 0).astype(np.uint8)[source]
    out[(before + sizes)[blank]] = 0x20
    offsets = np.append(0, np.cumsum(np.bincount(owner, total, len(texts)))).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def _scan(texts: textscan.Texts) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Per text its number of words, its runs and its collapsed text."""
    words = textscan.find_words(texts, textscan.NOT_BLANK)
    hashes = textscan.span_hashes(texts.data, words.starts, words.ends)
    text, start, length, period = find_runs(hashes, words.first)
    change = np.zeros(len(hashes) + 1, np.int64)
    at = words.first[text] + start
    np.add.at(change, at + period, 1)
    np.add.at(change, at + length, -1)
    offsets = np.append(0, np.cumsum(np.bincount(text, minlength=len(texts)))).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in (start, length, period)], ["start", "length", "period"])
    return (pa.array(np.diff(words.first).astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), runs),
            _joined(texts, words, np.cumsum(change[:-1]) == 0))


def periodic_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``df``: its id, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists start word, length and period by start, then period. In the
    ``collapsed`` text only the first period of every run is left.
    """
    rows = df.select(F.col(id_col), F.col(text_col).cast("string").alias("body"))
    runs = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))
    schema = T.StructType([rows.schema[0], T.StructField("n_words", T.LongType()), T.StructField("runs", runs),
                           T.StructField("collapsed", T.StringType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop, texts in textscan.text_chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, stop - begin), *_scan(texts)], names=schema.names)

    return rows.mapInArrow(scan, schema)


def run_digest(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the number of runs, the longest one and hashes of all runs and of the collapsed text.

    Of equally long runs the one with the smallest start, then period, is reported.
    """
    found = periodic_runs(df, id_col, text_col)
    rank = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", F.array_max(rank)).select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), (-F.col("top.back")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.short")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.short")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
