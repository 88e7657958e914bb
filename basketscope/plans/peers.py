"""The areas with the most similar baskets, as a fair group to compare an area with.

An area's profile is its share of every category.  Comparing all pairs of
areas would take the square of their number, so the search prunes by distance
to pivots.  Some areas are drawn as pivots, and every area joins the cell of
its nearest one.  Each area is first compared with the members of the few
cells around it, which bounds how far its peers can be.  Another cell is then
searched only if its members can be nearer than that.  Two lower limits hold
for all of them: the distance to the cell's pivot, less the cell's radius, and
the distance to the plane halfway between that pivot and the area's own.

The result is exact.  The number of cells grows with the areas, so the cells
stay small.  Large ones, such as those of many equal baskets, are compared in
blocks, and of each block only the nearest few rows go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketscope import model
from basketscope.plans import areas, curation
from basketscope.sources.workspace import new_work_dir

#: Areas of a cell, on average, and most pivots.
CELL = 1000
PIVOTS = 8192

#: Cells around an area that are searched first.
FIRST_CELLS = 3

#: Most members that one task compares with areas at once, and most areas for each of them.
BLOCK = 2000
ASKERS = 10

#: More than the rounding error of a squared distance.
ROUNDING = 1e-13

PROFILES = "area_id string, profile array<double>"
PEERS = "area_id string, peer_id string, distance double"


def basket_profiles(mix: DataFrame) -> DataFrame:
    """(``area_id``, ``profile``) from the rows of ``category_mix_per_area``: twelve shares, 0 where there is none."""
    share = lambda c: F.coalesce(F.sum(F.when(F.col("category") == c, F.col("share"))), F.lit(0.0))
    return mix.groupBy("area_id").agg(F.array(*map(share, model.CATEGORIES)).alias("profile"))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distance of every row of ``a`` to every row of ``b``."""
    squares = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        squares += (x[:, None] - y) ** 2
    return np.sqrt(squares)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared distances, faster but only exact up to ``ROUNDING``."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T


def _nearest(table: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest members for each asking row of a block, if nearer than its ``bound``.

    Members have no bound.  An area is not its own peer.
    """
    bound = table["bound"].to_numpy()
    asking, members = np.flatnonzero(~np.isnan(bound)), np.flatnonzero(np.isnan(bound))
    profiles = _matrix(table["profile"].combine_chunks())
    ids = table["area_id"].combine_chunks()
    code = ids.dictionary_encode().indices.to_numpy()
    n = min(k, len(members))
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start in range(0, len(asking) if n else 0, 500):
        rows = asking[start : start + 500]
        if np.isfinite(bound[rows]).any():
            rows = rows[_squares(profiles[rows], profiles[members]).min(axis=1) < bound[rows] ** 2 + ROUNDING]
        far = _distances(profiles[rows], profiles[members])
        far[code[rows][:, None] == code[members]] = np.inf
        best = np.argpartition(far, n - 1, axis=1)[:, :n]
        distance = np.take_along_axis(far, best, axis=1)
        row, place = np.nonzero(distance < bound[rows][:, None])
        found.append((rows[row], members[best[row, place]], distance[row, place]))
    area, peer, distance = map(np.concatenate, zip(*found))
    return pa.table([ids.take(pa.array(area)), ids.take(pa.array(peer)), pa.array(distance)], ["area_id", "peer_id", "distance"])


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("area_id"), blocks)


def _search(asking: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The nearest members of each block for the rows that ask there, up to ``k`` per block.

    Both have ``cell``, ``block``, ``area_id`` and ``profile``; those who ask have a ``bound`` too.
    """
    columns = ["cell", "block", "area_id", "profile", "bound"]
    sizes = asking.groupBy("cell", "block").agg(F.ceil(F.count("*") / (ASKERS * BLOCK)).alias("parts"))  # about one row per cell
    sizes = F.broadcast(sizes)
    asking = asking.join(sizes, ["cell", "block"]).select(*columns, _block(F.col("parts")).alias("part"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    members = members.withColumn("bound", F.lit(float("nan"))).join(sizes, ["cell", "block"]).select(*columns, every)
    return asking.unionByName(members).groupBy("cell", "block", "part").applyInArrow(lambda table: _nearest(table, k), PEERS)


def nearest_profiles(profiles: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """(``area_id``, ``peer_id``, ``peer_rank``, ``distance``): the ``k`` other areas nearest to each.

    Areas have fewer peers only if there are fewer other areas.
    """
    spark = profiles.sparkSession
    root = new_work_dir(spark, "comparable_areas")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    profiles = written(profiles, "profiles")
    n = profiles.count()
    wanted = min(pivots, max(int(n**0.5) + 1, n // CELL))
    drawn = profiles.orderBy(F.xxhash64("area_id")).limit(wanted).select("profile").toArrow()
    centres = _matrix(drawn["profile"].combine_chunks()) if n else np.zeros((0, len(model.CATEGORIES)))
    centres = centres[np.unique(centres.round(9), axis=0, return_index=True)[1]]  # equal baskets need one pivot

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                far = _squares(_matrix(part.column("profile")), centres)
                around = np.argsort(far, axis=1)[:, :FIRST_CELLS]
                from_pivot = np.sqrt(np.maximum(far[np.arange(len(part)), around[:, 0]], 0) + ROUNDING)
                new = [pa.array(around[:, 0]), pa.array(list(around)), pa.array(from_pivot)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, "cell", "around", "from_pivot"])

    placed = written(profiles.mapInArrow(assign, f"{PROFILES}, cell long, around array<long>, from_pivot double"), "cells")
    cells = placed.groupBy("cell").agg(F.count("*").alias("members"), F.max("from_pivot").alias("radius")).collect()  # one row per pivot
    radius, size = np.full(len(centres), -np.inf), np.zeros(len(centres), int)
    for row in cells:
        radius[row.cell], size[row.cell] = row.radius, row.members
    blocks = F.broadcast(spark.createDataFrame([(r.cell, -(-r.members // BLOCK)) for r in cells], "cell long, blocks long"))
    members = placed.join(blocks, "cell").select("cell", _block(F.col("blocks")).alias("block"), "area_id", "profile")

    # One block of each cell around an area bounds how far its k-th peer can be.
    ranked = F.row_number().over(Window.partitionBy("area_id").orderBy("distance", "peer_id"))
    first = placed.select("area_id", "profile", F.explode("around").alias("cell"), F.lit(float("inf")).alias("bound")).join(blocks, "cell")
    first = _search(first.withColumn("block", _block(F.col("blocks"))), members, k)
    first = written(first.withColumn("peer_rank", ranked).where(F.col("peer_rank") <= k).drop("peer_rank"), "first")
    bounds = first.groupBy("area_id").agg(F.when(F.count("*") == k, F.max("distance")).alias("bound"))

    def reach(far: np.ndarray) -> np.ndarray:
        """A distance within which each row has ``k`` others, from the sizes of whole cells."""
        whole = far + radius
        order = np.argsort(whole, axis=1)
        enough = size[order].cumsum(axis=1) > k
        within = np.take_along_axis(whole, order, axis=1)[np.arange(len(far)), enough.argmax(axis=1)]
        return np.where(enough.any(axis=1), within + ROUNDING**0.5, np.inf)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                own, around = part.column("cell").to_numpy(), _matrix(part.column("around"))
                bound = part.column("bound").fill_null(np.nan).to_numpy().copy()
                squares = _squares(_matrix(part.column("profile")), centres)
                far = np.sqrt(np.maximum(squares, 0))
                few = np.isnan(bound)
                bound[few] = reach(far[few])
                apart = np.sqrt(np.maximum(_squares(centres[own], centres), ROUNDING))
                plane = (squares - squares[np.arange(len(part)), own][:, None] - 4 * ROUNDING) / (2 * apart)
                least = np.maximum(np.maximum(far - radius - ROUNDING**0.5, plane), 0)
                row, cell = np.nonzero((least < bound[:, None]) & (size > 0))
                met = (around[row] == cell[:, None]).any(axis=1)
                kept = part.select(["area_id", "profile"]).take(pa.array(row))
                new = [pa.array(bound[row]), pa.array(cell), pa.array(met)]
                yield pa.RecordBatch.from_arrays([*kept.columns, *new], ["area_id", "profile", "bound", "cell", "met"])

    asking = placed.select("area_id", "profile", "cell", "around").join(bounds, "area_id", "left")
    asking = asking.mapInArrow(visits, f"{PROFILES}, bound double, cell long, met boolean").join(blocks, "cell")
    asking = asking.where(~F.col("met") | (F.col("blocks") > 1))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    asking = asking.select("*", every).where(~F.col("met") | (F.col("block") != _block(F.col("blocks"))))
    asking = written(asking.select("cell", "block", "area_id", "profile", "bound"), "visits")
    found = first.unionByName(_search(asking, members, k)).withColumn("peer_rank", ranked.cast("int"))
    return found.where(F.col("peer_rank") <= k).select("area_id", "peer_id", "peer_rank", "distance")


def comparable_areas(spark: SparkSession, directory: str, k: int = 5) -> DataFrame:
    """The ``k`` areas most like each small area, by the shares of their categories over all months."""
    mix = areas.category_mix_per_area(curation.read_long(spark, directory, level=model.SMALL))
    return nearest_profiles(basket_profiles(mix), k)
