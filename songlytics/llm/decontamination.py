"""Find benchmark passages in documents with a suffix automaton over words.

All test items form one automaton that accepts every word sequence found in
any of them. A document's words are streamed through it; the length of the
longest match that ends at each word tells whether the last thirteen words are
a passage of an item. An item of fewer words counts only as a whole. Only runs
of words that all occur in the benchmark are streamed, since a match cannot
contain any other word.

Automata are bounded: items are dealt into blocks of about ``BLOCK_WORDS`` words,
and tasks build the automaton of each block. The documents pass one block after
the other, so that neither a task nor Spark's driver holds more than one at a time,
however large the benchmark is.

Two limits decide what goes. A document goes as a whole if one word in
``MIN_COVERAGE`` is from the benchmark. From the others, passages of at least
``WINDOW_WORDS`` words are cut; shorter items, which also occur by chance, stay.

Nulls and repeats: a null text has no words and is never contaminated. Items
without words are ignored, repeated items count once, and an item without an
id is named by an empty string.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm import textscan
from songlytics.llm.tables import corpus_table
from songlytics.session import materialize

WINDOW_WORDS = 13
MIN_COVERAGE = 20  # one word in so many
BLOCK_WORDS = 1_000_000


def word_hashes(texts: textscan.Texts) -> tuple[textscan.Words, np.ndarray]:
    lowered = textscan.LOWER[texts.data]
    words = textscan.find_words(texts, textscan.LETTERS)
    return words, textscan.span_hashes(lowered, words.starts, words.ends)


class ItemAutomaton:
    """Suffix automaton of word-id sequences, each the words of one test item."""

    def __init__(self, items: list[tuple[str, np.ndarray]]) -> None:
        self.vocabulary = np.unique(np.concatenate([h for _, h in items]))
        sequences = [(name, np.searchsorted(self.vocabulary, hashes).tolist()) for name, hashes in items]
        self.shortest = min(min(len(s), WINDOW_WORDS) for _, s in sequences)
        self.steps: list[dict[int, int]] = [{}]
        self.longest, self.link = [0], [-1]
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.names: dict[int, set[str]] = {}
        for name, sequence in sequences:
            state = 0
            for i, word in enumerate(sequence, 1):
                state = self.steps[state][word]
                if i >= WINDOW_WORDS:
                    self.names.setdefault(self._holding(state, WINDOW_WORDS), set()).add(name)
            if len(sequence) < WINDOW_WORDS:
                self.names.setdefault(state, set()).add(name)

    def _add(self, longest: int, link: int, steps: dict[int, int]) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self.steps.append(steps)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence at ``last`` followed by ``word``, added if new."""
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.longest[known] == self.longest[last] + 1 else self._split(last, word, known)
        state = self._add(self.longest[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.steps[last][word]
            exact = self.longest[known] == self.longest[last] + 1
            self.link[state] = known if exact else self._split(last, word, known)
        return state

    def _split(self, last: int, word: int, known: int) -> int:
        """Separate the shorter sequences of ``known``, which end in more places."""
        shorter = self._add(self.longest[last] + 1, self.link[known], dict(self.steps[known]))
        self.link[known] = shorter
        while last >= 0 and self.steps[last].get(word) == known:
            self.steps[last][word] = shorter
            last = self.link[last]
        return shorter

    def _holding(self, state: int, length: int) -> int:
        """The state on the suffix path of ``state`` that holds its suffix of ``length`` words."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Passages in ``words`` as (first word, end, names of the items that hold it)."""
        state = length = 0
        for i, word in enumerate(words, 1):
            while state and word not in self.steps[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                length += 1
            if length < self.shortest:
                continue
            if length >= WINDOW_WORDS:
                at = self._holding(state, WINDOW_WORDS)
                yield i - WINDOW_WORDS, i, self.names[at]
                at = self.link[at]
            else:
                at = state if length == self.longest[state] else self.link[state]
            while at > 0:  # whole items that are shorter than a window
                if at in self.names:
                    yield i - self.longest[at], i, self.names[at]
                at = self.link[at]

    def find(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word spans of one text that lie inside passages, and the items found."""
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[place] == hashes, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for a, b in zip(edges[::2], edges[1::2]):
            if b - a < self.shortest:
                continue
            for start, end, names in self.matches(place[a:b].tolist()):
                start, end = int(a) + start, int(a) + end
                while spans and start <= spans[-1][1]:
                    start, end = min(start, spans[-1][0]), max(end, spans.pop()[1])
                spans.append((start, end))
                found |= names
        return spans, found


def item_blocks(spark: SparkSession, items: DataFrame, id_col: str, text_col: str,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """Stored automata over the distinct items with words: ``block`` and ``automaton``, pickled."""
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"), F.col(text_col).cast("string").alias("body"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in textscan.text_chunks(batch.column(1)):
                words, hashes = word_hashes(texts)
                lists = pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), lists], ["name", "words"])

    listed = materialize(spark, rows.distinct().mapInArrow(hashed, "name string, words array<bigint>").where("size(words) > 0"))
    total = listed.agg(F.sum(F.size("words"))).first()[0] or 0

    def build(block: pa.Table) -> pa.Table:
        sequences = [(name.as_py(), words.values.to_numpy().view(np.uint64)) for name, words in zip(block["name"], block["words"])]
        return pa.table({"block": block["block"][:1], "automaton": pa.array([pickle.dumps(ItemAutomaton(sequences))], pa.binary())})

    block = F.pmod(F.xxhash64("name", "words"), F.lit(total // block_words + 1))
    return materialize(spark, listed.withColumn("block", block).groupBy("block").applyInArrow(build, "block bigint, automaton binary"))


_FOUND = "struct<n_words: bigint, passages: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def _merged(parts: Iterable[list[tuple[int, int]]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(s for part in parts for s in part):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _cut(text: str, passages: list[dict]) -> str:
    """``text`` without the given word spans; what stands between them stays."""
    data = text.encode()
    words = word_hashes(textscan.Texts(np.frombuffer(data, np.uint8), np.array([0, len(data)])))[0]
    out, at = [], 0
    for p in passages:
        out.append(data[at:words.starts[p["start"]]])
        at = int(words.ends[p["end"] - 1])
    return b"".join([*out, data[at:]]).decode()


def _without_long_passages(texts: pa.Array, passages: list[list[dict]]) -> pa.Array:
    long = [[p for p in found if p["end"] - p["start"] >= WINDOW_WORDS] for found in passages]
    if not any(long):
        return texts
    return pa.array([_cut(t, found) if found else t for t, found in zip(texts.to_pylist(), long)], texts.type)


def benchmark_passages(df: DataFrame, items: DataFrame, text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", cut: bool = False) -> DataFrame:
    """``df`` with ``passages`` (word spans found in items), ``items`` and ``n_words``.

    The three columns form one struct, ``found``, so that they clash with no
    column of ``df``. With ``cut``, passages of ``WINDOW_WORDS`` or more are
    taken out of the texts, by the same Python process that found the last of
    them: a second Python step would double the processes of every task.
    """
    spark, names = df.sparkSession, df.columns
    df = df.withColumn("found", F.lit(None).cast(_FOUND))
    at = names.index(text_col)

    def search(block: Broadcast | None, last: bool = True):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = pickle.loads(block.value) if block else None
            for batch in batches:
                earlier = batch.column(len(names))
                for start, stop, texts in textscan.text_chunks(batch.column(at)):
                    words, hashes = word_hashes(texts)
                    out = []
                    for i, before in enumerate(earlier.slice(start, stop - start).to_pylist()):
                        own = hashes[words.first[i]:words.first[i + 1]]
                        spans, items_found = automaton.find(own) if automaton else ([], set())
                        if before:
                            spans = _merged([spans, [(p["start"], p["end"]) for p in before["passages"]]])
                            items_found = items_found | set(before["items"])
                        out.append({"n_words": len(own), "items": sorted(items_found),
                                    "passages": [{"start": a, "end": b} for a, b in spans]})
                    part = batch.slice(start, stop - start)
                    columns = [*part.columns[:-1], pa.array(out, earlier.type)]
                    if cut and last:
                        columns[at] = _without_long_passages(columns[at], [row["passages"] for row in out])
                    yield pa.RecordBatch.from_arrays(columns, schema=part.schema)
        return scan

    blocks = item_blocks(spark, items, item_id_col, item_text_col)
    numbers = [r["block"] for r in blocks.select("block").collect()]
    for i, number in enumerate(numbers, 1):
        block = spark.sparkContext.broadcast(bytes(blocks.where(F.col("block") == number).first()["automaton"]))
        df = df.mapInArrow(search(block, i == len(numbers)), df.schema)
        if i < len(numbers):
            df = materialize(spark, df)
            block.destroy()
    return df if numbers else df.mapInArrow(search(None), df.schema)


def _judged(df: DataFrame, found: str = "found") -> DataFrame:
    hit = F.aggregate(f"{found}.passages", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    return (df.withColumn("n_hit", hit)
            .withColumn("contaminated", F.expr(f"n_hit > 0 AND {MIN_COVERAGE} * n_hit >= {found}.n_words")))


def contamination_report(df: DataFrame, items: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Per row its id, word counts, the items found and whether it counts as contaminated."""
    rows = df.select(F.col(id_col), F.col(text_col).cast("string").alias("body"))
    found = _judged(benchmark_passages(rows, items, "body"))
    return found.select(
        id_col, "found.n_words", "n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), "contaminated", "found.passages")


def remove_contamination(df: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` without contaminated rows, and without long benchmark passages in the texts of the others.

    Texts without such passages and all other columns are unchanged.
    """
    packed = df.select(F.struct(*df.columns).alias("row"), F.col(text_col).cast("string").alias("body"))
    judged = _judged(benchmark_passages(packed, items, "body", cut=True)).where("NOT contaminated")
    clean = F.col("body").cast(df.schema[text_col].dataType)
    return judged.select(F.col("row").withField(text_col, clean).alias("row")).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination_report(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
