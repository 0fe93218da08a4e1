"""Remove every byte covered by a long string that occurs more than once in the corpus.

Each string of ``PASSAGE`` bytes is named by its anchor, the short string in it
with the smallest hash, so equal strings have equal anchors at equal places.
The strings named by one anchor lie together in one stretch of text, its
context. Anchors that occur once need no further look. The contexts of the
others meet in buckets, and there a merge of Burrows-Wheeler transforms finds
the repeats.

The transforms have symbols of 40 bytes: a context is read as 40 symbol strings,
one for each phase, and a passage is five successive symbols of one of them.
Every shard of contexts gets its own transform. Merging takes the interleaving
of the shards and refines it, one symbol of depth a round, by a stable sort of
the preceding symbols; after five rounds suffixes that share five symbols stand
in one interval, and intervals of two or more are the repeats. The suffixes of
different shards are never compared or sorted again.

An anchor that occurs too often for one task is handled by counting hashes of
its passages with a partially aggregated group-by, which finds the same.

Nulls and repeats: a null text is empty. Matches never cross texts. Rows with
equal texts of at least ``PASSAGE`` bytes cover each other completely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm import textscan
from songlytics.llm.key_filter import KeyFilter
from songlytics.llm.tables import corpus_table
from songlytics.session import materialize

PASSAGE = 200
SYMBOL = 40
DEPTH = PASSAGE // SYMBOL
ANCHOR = 32
SHARD_BYTES = 1 << 20
BUCKET_CONTEXTS = 8000
CROWDED = 30_000


class Anchors:
    """The anchors of a run of texts; places count from the start of the run."""

    def __init__(self, texts: textscan.Texts) -> None:
        offsets, size = texts.offsets, len(texts.data)
        self.text = self.low = self.high = np.zeros(0, np.int64)
        self.key = self.context = np.zeros(0, np.uint64)
        long = np.flatnonzero(np.diff(offsets) >= PASSAGE)
        if not len(long):
            return
        hasher = textscan.SpanHasher(texts.data)
        hashes = hasher.every(ANCHOR)
        places = np.uint64((1 << size.bit_length()) - 1)
        least = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
        span, width = 1, PASSAGE - ANCHOR + 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        steps = np.zeros(size + 1, np.int8)
        steps[offsets[long]] += 1
        steps[offsets[long + 1] - PASSAGE + 1] -= 1
        starts = np.flatnonzero(np.cumsum(steps[:size], dtype=np.int8))
        anchor = (least[starts] & places).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        last = np.append(first[1:], len(starts)) - 1
        self.low, self.high = starts[first], starts[last]  # where its passages start
        self.key = hashes[anchor[first]]
        self.context = hasher(self.low, self.high + PASSAGE)
        self.text = np.searchsorted(offsets, self.low, side="right") - 1


def _anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, texts in textscan.text_chunks(batch.column(0)):
            found = Anchors(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.key.view(np.int64)), pa.array(found.context.view(np.int64))], ["key", "context"])


def _symbol_hashes(contexts: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """The hashed symbol at every place of joined contexts, 0 where less than a symbol is left."""
    data = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))
    whole = np.flatnonzero(left > SYMBOL)
    symbols = np.zeros(len(data), np.uint64)
    symbols[whole] = textscan.SpanHasher(data).every(SYMBOL)[whole] | np.uint64(1)
    return symbols


def _numbered(hashes: np.ndarray) -> np.ndarray:
    """Hashes as successive numbers from 0 in the same order."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    numbers = np.zeros(len(hashes), np.int32)
    numbers[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1], dtype=np.int32)
    return numbers


def _may_repeat(symbols: np.ndarray, often: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The contexts that hold ``DEPTH`` successive symbols which all occur ``often``."""
    again = often[symbols]
    passage = again.copy()
    for k in range(SYMBOL, PASSAGE, SYMBOL):
        passage[:-k] &= again[k:]
    return np.logical_or.reduceat(passage, begins)


def _digits(symbols: np.ndarray) -> list[np.ndarray]:
    """Numbers of symbols as sort keys of 16 bits, which numpy sorts in linear time."""
    return [symbols.astype(np.uint16), (symbols >> 16).astype(np.uint16)]


def _symbol_order(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The transform of one shard: preceding symbols, contexts and places in suffix order.

    Every phase of a context is a string of symbols that ends in a terminator, 0.
    """
    owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    ends = np.cumsum(lengths)[owner]
    at = np.arange(len(symbols))
    keys = []
    for k in range(0, int(lengths.max()), SYMBOL):
        following = np.zeros(len(symbols), np.int32)
        following[:len(symbols) - k] = symbols[k:]
        following[at + k >= ends] = 0
        keys = _digits(following) + keys
    order = np.lexsort(keys)
    place = at - (ends - lengths[owner])
    before = np.where(place[order] >= SYMBOL, symbols[order - SYMBOL], 0)
    return before, owner[order], place[order].astype(np.int16)


def merged_intervals(shards: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Interleave shard transforms: shard and suffix in merged order, with interval numbers.

    Suffixes have equal interval numbers if they share their first ``DEPTH`` symbols.
    """
    source = np.repeat(np.arange(len(shards), dtype=np.int32), [len(s[0]) for s in shards])
    interval = np.zeros(len(source), np.int32)
    for _ in range(DEPTH):
        symbols = np.empty(len(source), np.int32)
        for i, (before, _, _) in enumerate(shards):
            symbols[source == i] = before
        order = np.lexsort(_digits(symbols))
        symbols, interval, source = symbols[order], interval[order], source[order]
        changed = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1])
        interval = np.append(0, np.cumsum(changed, dtype=np.int32)).astype(np.int32)
    return source, interval


def _shards(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of contexts that hold about ``SHARD_BYTES`` each."""
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        stop = int(np.searchsorted(ends, ends[start] + SHARD_BYTES)) + 1
        yield start, min(stop, len(lengths))
        start = stop


def repeated_places(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each context the first and last start of a passage that starts elsewhere too, or -1.

    Symbols are numbered over all contexts. A passage with a symbol that occurs once
    cannot repeat, so contexts without any other passage are left out of the transforms.
    """
    lengths = np.array([len(c) + 1 for c in contexts])  # one place more, so that each phase has a terminator
    low, high = np.full(len(contexts), PASSAGE * 2, np.int64), np.full(len(contexts), -1, np.int64)
    symbols = _numbered(np.concatenate([_symbol_hashes(contexts[a:b], lengths[a:b]) for a, b in _shards(lengths)]))
    often = np.bincount(symbols) > 1
    often[0] = False  # terminators are no part of a passage
    compared = _may_repeat(symbols, often, np.cumsum(lengths) - lengths)
    symbols, lengths, chosen = symbols[np.repeat(compared, lengths)], lengths[compared], np.flatnonzero(compared)
    if not len(chosen):
        return np.where(high < 0, -1, low), high
    begins = np.append(0, np.cumsum(lengths))
    ranges = list(_shards(lengths))
    shards = [_symbol_order(symbols[begins[a]:begins[b]], lengths[a:b]) for a, b in ranges]
    source, interval = merged_intervals(shards)
    owner, place = np.empty(len(source), np.int32), np.empty(len(source), np.int16)
    for i, (_, of_context, at) in enumerate(shards):
        owner[source == i] = of_context + ranges[i][0]
        place[source == i] = at
    whole = place + PASSAGE < lengths[owner]
    shared = whole & (np.bincount(interval[whole], minlength=interval[-1] + 1)[interval] > 1)
    np.minimum.at(low, chosen[owner[shared]], place[shared])
    np.maximum.at(high, chosen[owner[shared]], place[shared])
    return np.where(high < 0, -1, low), high


_CONTEXTS = "text_id binary, low int, high int, key bigint, context bigint, crowded boolean, body binary"


def _candidates(repeated: KeyFilter, varied: KeyFilter, crowded: KeyFilter):
    """Emits the anchors that may occur more than once, with their context where contexts differ."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for _, _, texts in textscan.text_chunks(batch.column(0)):
                found = Anchors(texts)
                chosen = np.flatnonzero(repeated.may_hold(found.key))
                key, context, text = found.key[chosen], found.context[chosen], found.text[chosen]
                ids = {t: hashlib.md5(texts.data[texts.offsets[t]:texts.offsets[t + 1]]).digest() for t in np.unique(text)}
                differs, bodies = varied.may_hold(key), []
                for wanted, c, low, high in zip(differs, context.tolist(), found.low[chosen], found.high[chosen]):
                    bodies.append(texts.data[low:high + PASSAGE].tobytes() if wanted and c not in sent else None)
                    if wanted and len(sent) < 1_000_000:
                        sent.add(c)
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[t] for t in text], pa.binary()),
                    pa.array((found.low[chosen] - texts.offsets[text]).astype(np.int32)),
                    pa.array((found.high[chosen] - texts.offsets[text]).astype(np.int32)),
                    pa.array(key.view(np.int64)), pa.array(context.view(np.int64)),
                    pa.array(crowded.may_hold(key) & differs), pa.array(bodies, pa.binary()),
                ], ["text_id", "low", "high", "key", "context", "crowded", "body"])
    return scan


def _bucket_repeats(contexts: pd.DataFrame) -> pd.DataFrame:
    """Where repeats start within each context of a bucket; all of it if it occurs twice."""
    contexts = contexts.reset_index(drop=True)
    twice = contexts["copies"] > 1
    contexts["first"], contexts["last"] = np.where(twice, 0, -1), np.where(twice, PASSAGE, -1)
    compared = contexts.index[contexts["body"].notna()]
    if len(compared) and not twice[compared].all():
        first, last = repeated_places(contexts["body"][compared].tolist())
        alone = ~twice[compared].to_numpy()
        contexts.loc[compared[alone], "first"] = first[alone]
        contexts.loc[compared[alone], "last"] = last[alone]
    return contexts.loc[contexts["last"] >= 0, ["key", "context", "first", "last"]]


def _passage_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, context, copies, body in zip(*[batch.column(i).to_pylist() for i in range(4)]):
            hashes = textscan.SpanHasher(np.frombuffer(body, np.uint8)).every(PASSAGE).view(np.int64)
            size = len(hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * size, pa.int64()), pa.array([context] * size, pa.int64()), pa.array([copies] * size, pa.int64()),
                 pa.array(np.arange(size, dtype=np.int32)), pa.array(hashes)], ["key", "context", "copies", "start", "passage"])


def _crowded_repeats(contexts: DataFrame) -> DataFrame:
    """The same as ``_bucket_repeats``, by counting passages instead of gathering contexts."""
    passages = contexts.select("key", "context", "copies", "body").where("body IS NOT NULL").mapInArrow(
        _passage_hashes, "key bigint, context bigint, copies bigint, start int, passage bigint")
    often = passages.groupBy("passage").agg(F.sum("copies").alias("total")).where("total > 1")
    return passages.join(often, "passage").groupBy("key", "context").agg(F.min("start").alias("first"), F.max("start").alias("last"))


def _merged(spans: Column) -> Column:
    """Sorted spans with those that touch joined."""
    def step(out: Column, s: Column) -> Column:
        last = F.element_at(out, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when((F.size(out) > 0) & (F.get(out, F.size(out) - 1)["end"] >= s["start"]),
                      F.concat(F.slice(out, F.lit(1), F.size(out) - 1), F.array(joined))).otherwise(F.concat(out, F.array(s)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start: int, end: int>>"), step)


def repeated_spans(spark: SparkSession, df: DataFrame, text_col: str = "text", crowded: int = CROWDED) -> DataFrame:
    """``text_id`` (MD5 of the bytes) and ``spans`` (byte ranges to remove) of texts with repeats.

    Anchors that occur more than ``crowded`` times are counted by passage
    instead of being merged in a bucket.
    """
    texts = df.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("body"))
    anchors = texts.mapInArrow(_anchor_counts, "key bigint, context bigint")
    keys = materialize(spark, anchors.groupBy("key").agg(
        F.count("*").alias("places"), (F.min("context") != F.max("context")).alias("varied")).where("places > 1"))
    scan = _candidates(KeyFilter(keys, "key"), KeyFilter(keys.where("varied"), "key"),
                       KeyFilter(keys.where(F.col("varied") & (F.col("places") > crowded)), "key"))
    places = materialize(spark, texts.mapInArrow(scan, _CONTEXTS))
    contexts = places.groupBy("key", "context", "crowded").agg(
        F.count("*").alias("copies"), F.first("body", ignorenulls=True).alias("body"))
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), places.count() // BUCKET_CONTEXTS)
    merged = (contexts.where("NOT crowded").withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
              .groupBy("bucket").applyInPandas(_bucket_repeats, "key bigint, context bigint, first int, last int"))
    found = materialize(spark, merged.union(_crowded_repeats(contexts.where("crowded"))))
    spans = F.struct((F.col("low") + F.col("first")).alias("start"),
                     (F.least(F.col("high"), F.col("low") + F.col("last")) + PASSAGE).alias("end"))
    return (places.select("text_id", "low", "high", "key", "context").join(found, ["key", "context"])
            .groupBy("text_id").agg(_merged(F.collect_set(spans)).alias("spans")))


def without_repeats(spark: SparkSession, df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with ``body`` (the bytes of each text), ``removed`` (byte ranges) and ``kept`` (the remaining bytes).

    Columns of these names in ``df`` are replaced.
    """
    spans = materialize(spark, repeated_spans(spark, df, text_col))
    body = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    joined = (df.withColumn("body", body).drop("removed", "kept").alias("docs")
              .join(spans.alias("found"), F.unhex(F.md5("docs.body")) == F.col("found.text_id"), "left"))

    def step(state: Column, s: Column) -> Column:
        piece = F.substring(F.col("body"), state["at"] + 1, s["start"] - state["at"])
        return F.struct(s["end"].alias("at"), F.concat(state["out"], piece).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit(b"").alias("out"))
    rest = F.aggregate("found.spans", begin, step, lambda x: F.concat(
        x["out"], F.substring(F.col("body"), x["at"] + 1, F.octet_length("body"))))
    kept = F.when(F.col("found.spans").isNull(), F.col("body")).otherwise(rest)
    removed = F.coalesce("found.spans", F.array().cast(spans.schema["spans"].dataType))
    return joined.select("docs.*", kept.alias("kept"), removed.alias("removed"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without its repeated passages."""
    found = without_repeats(spark, corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.octet_length("body").cast("bigint").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
