"""Groups of any size compared in blocks, and classes made of the links found.

Used by the similarity joins: the members of a group (a bucket, family or
cluster) are cut into blocks, every two blocks meet in a row of their own,
and the task that reads it returns one row per linked member, never pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketscope.llm.components import connected_components
from basketscope.sources.workspace import new_work_dir

LINKS = "a long, b long, links long"

#: Rows up to this number are broadcast to a scan of texts (up to 16 bytes each).
BROADCAST_ROWS = 1_000_000

#: Bits per row of the map that tells a scan of texts which of them more rows need, and its size in bits at most (32 MB).
MAP_BITS = 16
MOST_MAP_BITS = 1 << 28


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new shared folder and read from there."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def joined_few(texts: DataFrame, wanted: DataFrame, on: list[str], size: int) -> DataFrame:
    """``texts`` joined with ``wanted``, which is written already and needs few of them.

    If ``wanted`` is too large to broadcast (``size`` says how many rows it counts as), a bit map of its keys
    is sent to the scan instead, so hardly any text is shuffled that finds no partner.
    """
    if size <= BROADCAST_ROWS:
        return texts.join(F.broadcast(wanted), on)
    return possibly_wanted(texts, wanted, on, size).join(wanted, on)


def possibly_wanted(texts: DataFrame, wanted: DataFrame, on: list[str], size: int) -> DataFrame:
    """All rows of ``texts`` whose key is in ``wanted``, and a few others whose key has the same bit."""
    place = F.pmod(F.xxhash64(*on), F.lit(min(MAP_BITS * size, MOST_MAP_BITS))) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = wanted.groupBy(part.alias("map_part")).agg(F.bitmap_construct_agg(bit).alias("map_bits"))
    byte = F.conv(F.hex(F.substring("map_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = texts.withColumn("map_part", part).join(F.broadcast(bits), "map_part")
    return found.filter(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("map_part", "map_bits")


def in_blocks(rows: DataFrame, key: str, blocks: Column, payload: list[str]) -> DataFrame:
    """``rows`` gathered by ``key`` and pair of blocks; ``block`` is a member's own one.

    A group that fits one block gives one row.  Each member of a larger group meets the members of
    every block once, in the row of the two blocks.
    """
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (
        rows.withColumn("blocks", blocks.cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .select("*", other)
        .groupBy(key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list(F.struct("node", "block", *payload)).alias("members"))
        .filter(F.size("members") > 1)
    )


def local_roots(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node that each node reaches over the links (a, b), which are places in ``nodes``."""
    roots = nodes.copy()
    while True:
        before = roots.copy()
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        if (roots == before).all():
            return roots


def members(row: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of a gathered row, and the pairs of places that this row compares."""
    nodes, block = row.field("node").to_numpy(), row.field("block").to_numpy()
    a, b = np.triu_indices(len(nodes), 1)
    if block.min() != block.max():
        cross = block[a] != block[b]
        a, b = a[cross], b[cross]
    return nodes, a, b


def linked_rows(nodes: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """The links (a, b) between places in ``nodes`` as one row per linked node.

    ``links`` counts the items on the other side, and ``b`` is a node to join ``a`` with.
    """
    links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    roots, linked = local_roots(nodes, a, b), links > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes[linked]), pa.array(roots[linked]), pa.array(links[linked].astype(np.int64))], ["a", "b", "links"]
    )


def classes_of(items: DataFrame, links: DataFrame) -> DataFrame:
    """(``item``, ``class_id``, ``n_links``) for every row of ``items`` (``item``, ``node``).

    Items of one node are copies, linked with each other.  ``links`` (LINKS) joins nodes.
    ``class_id`` is the least item reached over any number of links.
    """
    nodes = items.groupBy("node").agg(F.min("item").alias("least"), F.count("*").alias("copies"))
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    found = (
        nodes.join(connected_components(links), "node", "left")
        .join(counted, "node", "left")
        .select("node", "least", "copies", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    least = found.groupBy("root").agg(F.min("least").alias("class_id"))
    found = found.join(least, "root").select("node", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return items.join(found, "node").select("item", "class_id", "n_links")
