"""Near-duplicate documents by one-permutation MinHash.

Every text becomes the set of its five-word shingles, hashed to 64 bits. One
pass splits the hash range into equal bins and keeps the smallest hash of each
bin; empty bins borrow from a bin chosen by a fixed random sequence (optimal
densification), so short texts get signatures as reliable as long ones. Bands
of bins are bucket keys. Within a bucket only a star of candidate pairs is
made: every member with the member that shares most buckets overall, so the
number of pairs grows with the members and not with their square. Pairs are
then confirmed on the full shingle sets and joined to components.

Two texts can be alike and yet both differ from the centre of their star. So
where a bucket still holds several components, its ``CENTRES`` members of most
reach are compared with the other components, which joins most of what belongs
together. What is still apart then goes through an exact prefix-filter join:
two texts that are alike share one of their rarest shingles, and only texts
that do are compared. So no link between texts that share a bucket is lost, and
texts that merely share a template are not compared with each other. Set sizes
and parity sketches, which never rule out a pair that is alike, leave few of
these pairs for the full sets.

Texts with equal shingle sets collapse to one class before any bucket is
formed, so groups of exact copies cost one row however large they are.

Nulls and repeats: a null or blank text has no shingles and links with
nothing; it is its own component. Repeated rows and repeated ids are links
like any others. A null ``id`` is ignored by the smallest id of a component.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlytics.llm import textscan
from songlytics.llm.components import connected_components
from songlytics.llm.key_filter import KeyFilter
from songlytics.llm.tables import corpus_table
from songlytics.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
CENTRES = 16
SKETCH_WORDS = 16
MEMBERS_PER_TASK = 1000
SIZE_STEP = 1.05

_SIGNATURE_SCHEMA = ("row_id {id_type}, n_shingles bigint, set_id binary, text_key bigint, bands array<bigint>, "
                     "sketch array<bigint>")


@functools.cache
def _donors() -> np.ndarray:
    """For each bin, the bins it tries in turn when it is empty."""
    return np.random.default_rng(7).integers(0, BINS, (64 * BINS, BINS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value per bin of a sorted, distinct, non-empty hash array, densified."""
    width = np.uint64(2**64 // BINS)
    at = np.searchsorted(shingles, np.arange(BINS, dtype=np.uint64) * width)
    ends = np.append(at[1:], len(shingles))
    full = at < ends
    values = np.where(full, shingles[np.minimum(at, len(shingles) - 1)], np.uint64(0))
    if full.all():
        return values
    source = np.arange(BINS)
    empty = np.flatnonzero(~full)
    for attempt in _donors():
        source[empty] = attempt[empty]
        empty = empty[~full[source[empty]]]
        if not len(empty):
            break
    else:
        source[empty] = np.flatnonzero(full)[0]
    return values[source]


def band_keys(values: np.ndarray) -> np.ndarray:
    """One bucket key per band of a signature; keys of different bands differ."""
    rows = values.reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = textscan.mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether the number of shingles per slot is odd, as ``SKETCH_WORDS`` words of 64 bits.

    A shingle that only one of two sets has flips one bit, so the sketches of
    two sets differ in at most as many bits as the sets differ in shingles.
    """
    slots = (shingles & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=64 * SKETCH_WORDS).astype(np.uint8) & 1).view(np.uint64)


def shingle_sets(texts: textscan.Texts) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; shorter texts are one shingle."""
    lowered = textscan.Texts(textscan.LOWER[texts.data], texts.offsets)
    words = textscan.find_words(lowered, textscan.NOT_BLANK)
    hashes = textscan.span_hashes(lowered.data, words.starts, words.ends)
    windows = textscan.window_hashes(hashes, SHINGLE_WORDS)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(windows[a:b - SHINGLE_WORDS + 1])
        elif b > a:
            yield textscan.window_hashes(hashes[a:b], b - a)
        else:
            yield hashes[:0]


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(x) for x in parts], out=offsets[1:])
    values = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _set_id(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None


def _text_keys(texts: textscan.Texts) -> np.ndarray:
    return textscan.span_hashes(texts.data, texts.offsets[:-1], texts.offsets[1:])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop, texts in textscan.text_chunks(batch.column(1)):
            sets = list(shingle_sets(texts))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(start, stop - start),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) for s in sets], pa.binary()),
                pa.array(_text_keys(texts).view(np.int64)),
                _list_array([band_keys(signature(s)) if len(s) else s for s in sets]),
                _list_array([parity_sketch(s) if len(s) else s for s in sets]),
            ], ["row_id", "n_shingles", "set_id", "text_key", "bands", "sketch"])


def text_signatures(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, shingle count, the id of its shingle set, a hash of the text, bucket keys and sketch."""
    rows = df.select(F.col(id_col).alias("row_id"), F.col(text_col).cast("string").alias("body"))
    schema = _SIGNATURE_SCHEMA.format(id_type=rows.schema["row_id"].dataType.simpleString())
    return rows.mapInArrow(_signatures, schema)


def full_sets(df: DataFrame, wanted: KeyFilter, text_col: str = "text") -> DataFrame:
    """``set_id`` and ``shingles`` of the texts whose hash ``wanted`` may hold.

    Making the sets again for the few texts in candidate pairs takes less than
    storing and shuffling those of all texts.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in textscan.text_chunks(batch.column(0)):
                keys = _text_keys(texts)
                chosen = np.zeros(len(keys), bool)
                chosen[np.unique(keys, return_index=True)[1]] = True  # copies once
                sets = list(shingle_sets(texts.rows(chosen & wanted.may_hold(keys))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) for s in sets], pa.binary()), _list_array(sets)], ["set_id", "shingles"])

    return df.select(F.col(text_col).cast("string")).mapInArrow(scan, "set_id binary, shingles array<bigint>")


def bucket_members(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """Classes by bucket (``bucket``, ``set_id``, ``n_shingles``, ``sketch``), for buckets of two or more.

    ``reach`` says how many bucket mates a class has overall; the least edited
    text of a group of near copies has the most.
    """
    entries = classes.select("set_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = materialize(spark, entries.join(shared, "bucket"))
    reach = members.groupBy("set_id").agg(F.sum("members").alias("reach"))
    about = reach.join(classes.select("set_id", "sketch"), "set_id")
    return materialize(spark, members.drop("members").join(about, "set_id"))


def star_pairs(spark: SparkSession, members: DataFrame) -> DataFrame:
    """Candidate pairs (``a``, ``b``) of every member of a bucket with the one of most reach."""
    centres = (members.groupBy("bucket").agg(F.max(F.struct("reach", "set_id")).alias("top"))
               .select("bucket", F.col("top.set_id").alias("a")))
    return (members.join(materialize(spark, centres), "bucket")
            .where("a <> set_id").select("a", F.col("set_id").alias("b")).distinct())


def _may_be_alike() -> Column:
    """Whether sizes and sketches of a centre and a member allow ``MIN_SIMILARITY_PERCENT``."""
    sizes = 100 * F.least("size", "n_shingles") >= MIN_SIMILARITY_PERCENT * F.greatest("size", "n_shingles")
    differ = functools.reduce(Column.__add__, [
        F.bit_count(F.get("drawn", F.lit(i)).bitwiseXOR(F.get("sketch", F.lit(i)))) for i in range(SKETCH_WORDS)])
    most = (100 - MIN_SIMILARITY_PERCENT) * (F.col("size") + F.col("n_shingles"))
    return sizes & ((100 + MIN_SIMILARITY_PERCENT) * differ <= most)


def open_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, with their ``component`` and the tasks (``parts``) to use."""
    placed = (members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.ceil(F.count("*") / MEMBERS_PER_TASK).alias("parts"))
             .where("low <> high").select("bucket", "parts"))
    return placed.join(mixed, "bucket")


def centre_pairs(still_open: DataFrame) -> DataFrame:
    """Candidate pairs between components that share a bucket, around its ``CENTRES`` members of most reach.

    The members of a large bucket are dealt over several tasks, each of which
    gets all centres.
    """
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("reach"), "set_id"))
    centres = (still_open.withColumn("rank", rank).where(F.col("rank") <= CENTRES)
               .select("bucket", F.explode(F.sequence(F.lit(1), "parts")).alias("part"), F.col("set_id").alias("centre"),
                       F.col("component").alias("around"), F.col("n_shingles").alias("size"), F.col("sketch").alias("drawn")))
    dealt = still_open.withColumn("part", F.pmod(F.xxhash64("set_id"), "parts") + 1)
    return (centres.join(dealt, ["bucket", "part"]).where((F.col("component") != F.col("around")) & _may_be_alike())
            .select(F.least("centre", "set_id").alias("a"), F.greatest("centre", "set_id").alias("b")).distinct())


def _first_shingles(texts: DataFrame, partner_is_longer: bool) -> DataFrame:
    """The shingles of which a text must share one with any partner alike, by the size bands of both.

    ``ordered`` holds the shingles that a text shares with other components,
    rarest first. If a partner must share ``need`` of them, one is among all
    but the last ``need - 1``; a text that has fewer gives no row at all.
    """
    band = F.floor(F.log("size") / math.log(SIZE_STEP))
    gaps = math.ceil(math.log(100 / MIN_SIMILARITY_PERCENT) / math.log(SIZE_STEP))
    spread = texts.withColumn("band", band).withColumn("gap", F.explode(F.sequence(F.lit(0), F.lit(gaps))))
    if partner_is_longer:
        short_band, least = F.col("band"), F.greatest("size", F.floor(F.pow(F.lit(SIZE_STEP), F.col("band") + F.col("gap"))))
    else:
        short_band = F.col("band") - F.col("gap")
        least = F.greatest(F.floor(F.col("size") * MIN_SIMILARITY_PERCENT / 100), F.floor(F.pow(F.lit(SIZE_STEP), short_band)))
    need = F.ceil(MIN_SIMILARITY_PERCENT * (F.col("size") + least) / (100 + MIN_SIMILARITY_PERCENT))
    first = F.slice("ordered", F.lit(1), F.greatest(F.size("ordered") - need + 1, F.lit(0)).cast("int"))
    return spread.select("set_id", "component", "size", short_band.alias("short_band"), "gap", F.explode(first).alias("entry"))


def rare_shingle_pairs(spark: SparkSession, still_open: DataFrame, sets: DataFrame) -> DataFrame:
    """Candidate pairs of texts of different components, among them all that are alike.

    Texts meet only through their rarest shared shingles (a prefix filter), so
    texts around one template, each with enough words of its own, never meet.
    """
    about = still_open.select("set_id", "component", F.col("n_shingles").alias("size"), "sketch").dropDuplicates(["set_id"])
    about = materialize(spark, about)
    held = about.drop("sketch").join(sets, "set_id").withColumn("shingle", F.explode("shingles")).drop("shingles")
    between = (held.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low <> high").select("shingle", "texts"))
    texts = materialize(spark, held.join(between, "shingle").groupBy("set_id", "component", "size")
                        .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("ordered")))
    short = _first_shingles(texts, True).withColumnsRenamed({"set_id": "a", "component": "around", "size": "least"})
    long = _first_shingles(texts, False).withColumnRenamed("set_id", "b")
    met = (short.join(long, ["short_band", "gap", "entry"])
           .where((F.col("around") != F.col("component")) & (F.struct("least", "a") < F.struct("size", "b")))
           .select("a", "b").distinct())
    one = about.select(F.col("set_id").alias("a"), "size", F.col("sketch").alias("drawn"))
    other = about.select(F.col("set_id").alias("b"), F.col("size").alias("n_shingles"), "sketch")
    return met.join(one, "a").join(other, "b").where(_may_be_alike()).select("a", "b")


def confirmed_pairs(pairs: DataFrame, sets: DataFrame,
                    min_percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """The pairs whose full shingle sets overlap by at least ``min_percent`` of their union."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b")).cast("bigint")
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return (pairs.join(right, "b").join(left, "a").withColumn("common", common)
            .where(100 * F.col("common") >= min_percent * union).select("a", "b"))


def linked_groups(spark: SparkSession, members: DataFrame, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Components over the confirmed ``pairs`` and over the links that their stars missed."""
    links = materialize(spark, confirmed_pairs(pairs, sets))
    groups = connected_components(spark, links)
    for search in (centre_pairs, lambda still_open: rare_shingle_pairs(spark, still_open, sets)):
        still_open = materialize(spark, open_members(members, groups))
        found = materialize(spark, confirmed_pairs(search(still_open), sets))
        if not found.isEmpty():
            links = links.union(found)
            groups = connected_components(spark, links)
    return groups


def near_duplicate_components(spark: SparkSession, df: DataFrame, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """Per row of ``df``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over confirmed links, the
    row's own included; ``kept`` marks the rows that carry it.
    """
    signed = materialize(spark, text_signatures(df, id_col, text_col))
    of_text = signed.where("set_id IS NOT NULL")
    members = bucket_members(spark, of_text.select("set_id", "n_shingles", "bands", "sketch").dropDuplicates(["set_id"]))
    pairs = materialize(spark, star_pairs(spark, members))
    used = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = KeyFilter(of_text.select("set_id", "text_key").distinct().join(used, "set_id"), "text_key")
    sets = materialize(spark, full_sets(df, wanted, text_col).dropDuplicates(["set_id"]))
    groups = linked_groups(spark, members, pairs, sets)
    smallest = of_text.groupBy("set_id").agg(F.min("row_id").alias("smallest"))
    grouped = smallest.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = materialize(spark, grouped.select("set_id", "smallest", F.coalesce("component", "set_id").alias("component")))
    lowest = grouped.groupBy("component").agg(F.min("smallest").alias("lowest"))
    lowest = materialize(spark, grouped.join(lowest, "component").select("set_id", "lowest"))
    component = F.when(F.col("set_id").isNull(), F.col("row_id")).otherwise(F.col("lowest"))
    return (signed.select("row_id", "n_shingles", "set_id").join(lowest, "set_id", "left")
            .select(F.col("row_id").alias(id_col), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def keep_one_of_each(spark: SparkSession, df: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``df`` with one row of every near-duplicate component, its columns unchanged.

    Repeated rows of the kept id and text become one row.
    """
    found = near_duplicate_components(spark, df, id_col, text_col)
    kept = found.where("kept").select(id_col).distinct().alias("kept")
    return (df.alias("docs").join(kept, F.col(f"docs.{id_col}").eqNullSafe(F.col(f"kept.{id_col}")), "left_semi")
            .dropDuplicates([id_col, text_col]))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, to keep one document of each."""
    return near_duplicate_components(spark, corpus_table(spark, data_dir, "documents"))
