"""Pack documents into training sequences of fixed length, best fit first.

Best-fit decreasing puts each piece, longest first, into the open sequence it
fills most tightly. Pieces of one length are interchangeable, so the plan needs
only how many pieces there are of each length: it is made from a table of at
most ``capacity`` counts, whatever the size of the corpus, and a segment tree
over remaining capacities finds the tightest open sequence in logarithmic
time. The plan says where the n-th piece of a length goes, and every task
places its own pieces by it.

Nulls and repeats: a null text is an empty document, a piece of one token (the
separator). Repeated rows are packed like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm.ranks import numbered
from songlytics.llm.tables import corpus_table
from songlytics.llm.tokens import encoder, tokenizer_file
from songlytics.session import materialize

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
TEXTS_AT_ONCE = 64


class CapacityTree:
    """Segment tree over remaining capacities 0 to ``capacity`` that hold open sequences."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)

    def mark(self, room: int, filled: bool) -> None:
        at = room + self.leaves
        self.filled[at] = filled
        while at > 1:
            at //= 2
            self.filled[at] = self.filled[2 * at] or self.filled[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest marked capacity of at least ``length``."""
        at = length + self.leaves
        while not self.filled[at]:
            while at & 1:  # a right child: go up until there is something to the right
                at //= 2
                if at <= 1:
                    return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Rows (length, first rank, sequence of that rank, offset), sorted; ranks start at 0.

    Pieces of a length from one row's rank up to the next row's go to
    consecutive sequences, all at the same offset.
    """
    tree = CapacityTree(capacity)
    rooms: dict[int, list[tuple[int, int]]] = {}  # remaining capacity: runs of sequences
    plan, opened = [], 0

    def leave(room: int, first: int, size: int) -> None:
        if room:
            rooms.setdefault(room, []).append((first, size))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                new = max(1, left // (capacity // length))
                leave(capacity, opened, new)
                opened += new
                continue
            first, size = rooms[room].pop()
            used = min(size, left)
            if used < size:
                rooms[room].append((first + used, size - used))
            if not rooms[room]:
                tree.mark(room, False)
            plan.append((length, rank, first, capacity - room))
            leave(room - length, first, used)
            rank, left = rank + used, left - used
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def token_pieces(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as token pieces: id, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers. Each document ends with
    a separator; only those longer than ``capacity`` are cut. ``tokenizer`` is
    the content of a tokenizer file.
    """
    rows = df.select(F.col(id_col), F.col(text_col).cast("string").alias("body"))
    kind = rows.schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                owner, piece, start, length, ids = [], [], [], [], []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for i, found in enumerate(encoder(tokenizer).encode(texts)):
                    whole = np.append(found, SEPARATOR).astype("<u4")
                    for k, first in enumerate(range(0, len(whole), capacity)):
                        own = whole[first:first + capacity]
                        owner.append(i)
                        piece.append(k)
                        start.append(first)
                        length.append(len(own))
                        ids.append(own.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    [id_col, "piece", "start", "length", "ids"])

    return rows.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids binary")


def pack(spark: SparkSession, pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` is at most ``capacity``.

    ``order`` names columns that tell the pieces apart. ``pieces`` is read
    twice and should be a stored table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit_plan(counts, capacity)
    widest = max(counts.values(), default=0) + 1
    keys = plan[:, 0] * widest + plan[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * widest + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 2] + rank.to_numpy() - plan[at, 1], "offset": plan[at, 3]})

    ranked = numbered(spark, pieces, "length", order, "rank").withColumn("place", place("length", "rank"))
    return ranked.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(spark: SparkSession, df: DataFrame, tokenizer: str, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence."""
    pieces = materialize(spark, token_pieces(df, tokenizer, id_col, text_col, capacity))
    return pack(spark, pieces, [id_col, "piece", "ids"], capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences, each piece with a checksum of its ids."""
    pieces = token_pieces(corpus_table(spark, data_dir, "documents"), tokenizer_file())
    pieces = materialize(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return pack(spark, pieces, ["doc_id", "piece", "ids_crc32"])
