"""Assign documents to shards through a weighted tree of regions, racks and shards.

From the root down, every child of a node draws a number from a hash of the
document id and the child's place, scaled by the child's weight; the best draw
wins. A child's draw does not depend on its siblings, so when weights change,
documents move only into subtrees that became heavier or out of those that
became lighter. A new shard in a region of its own takes documents only into
itself.

Nulls and repeats: rows with equal ids, a null id included, share a shard. A
null text has no bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm.ranks import numbered
from songlytics.llm.tables import corpus_table
from songlytics.session import materialize

SHARDS = 8
RACK_SHARDS = 2
REGION_RACKS = 2

#: A shard is its weight; racks and regions are sequences of what they hold.
Node = float | Sequence["Node"]


def even_tree(shards: int) -> list[list[list[float]]]:
    """Regions of two racks of two shards each, all of weight 1, filled in order."""
    racks = [[1.0] * min(RACK_SHARDS, shards - at) for at in range(0, shards, RACK_SHARDS)]
    return [racks[at:at + REGION_RACKS] for at in range(0, len(racks), REGION_RACKS)]


def weight(node: Node) -> float:
    return node if isinstance(node, (int, float)) else sum(map(weight, node))


def leaves(node: Node) -> int:
    return 1 if isinstance(node, (int, float)) else sum(map(leaves, node))


def shard_of(key: Column, tree: Node, place: str = "", first: int = 0) -> Column:
    """The shard number, counted from ``first``, that ``key`` reaches in ``tree``."""
    if isinstance(tree, (int, float)):
        return F.lit(first)
    draws = []
    for i, child in enumerate(tree):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{place}/{i}")), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.ln(uniform) / F.lit(float(weight(child)))).alias("draw"), F.lit(i).alias("child")))
    if len(draws) == 1:
        return shard_of(key, tree[0], f"{place}/0", first)
    winner = F.array_min(F.array(*draws))["child"]
    below = []
    for i, child in enumerate(tree):
        below.append(shard_of(key, child, f"{place}/{i}", first))
        first += leaves(child)
    return F.element_at(F.array(*below), winner + 1)


def shard_documents(spark: SparkSession, df: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row its id, size, checksum, shard, place in the shard, and shard after growth by one."""
    body = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = materialize(spark, df.select(
        F.col(id_col), (F.octet_length(body) + 1).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col(id_col), even_tree(shards)).alias("shard"),
        shard_of(F.col(id_col), even_tree(shards + 1)).alias("grown_shard")))
    placed = numbered(spark, rows, "shard", [id_col, "text_crc32", "size"], "slot")
    return placed.select(id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight shards by their id."""
    return shard_documents(spark, corpus_table(spark, data_dir, "documents"))
