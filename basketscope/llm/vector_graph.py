"""Near-duplicate embeddings, found by searching flat proximity graphs.

Vectors are spread over clusters that overlap: each goes to its nearest few
centres.  Clusters of any size are cut into shards of bounded size.  For
each shard a task builds a graph in which a vector keeps neighbours in
different directions.  The adjacency lists of all shards are united, so a
vector brings the neighbours it met elsewhere to each of its shards.  Then
every vector is searched for, greedily from the shard's medoid, and the
search widens from there over all neighbours within the range.  Links are
verified in double precision.

A sample of vectors is compared with all others to audit the links found.
If too many are missing, the search is repeated with twice the overlap.

Copies of a vector are one vector throughout, with a number of copies.

Odd input: vectors that are null, zero, or with null or non-finite components
link with nothing; vectors of different lengths don't link, and each length is
searched on its own; repeated ids are separate vectors; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscope.llm.blocks import LINKS, classes_of, in_blocks, linked_rows, members, stored
from basketscope.llm.ngram_vectors import unit

SIMILARITY = 0.95

#: Vectors per cluster and per block of a larger one (about), and clusters that each vector goes to.  A task
#: holds all similarities of two blocks, so its memory grows with the square of SHARD_ROWS.
SHARD_ROWS = 1000
OVERLAP = 3

#: Centres are chosen from a sample of SAMPLE_ROWS vectors; there are at most MOST_CENTRES.
SAMPLE_ROWS = 16_000
MOST_CENTRES = 4000

#: Neighbours kept per vector, nearest and random candidates they are chosen from, and how many times
#: farther than from a kept neighbour a vector must be to count as the same direction.
DEGREE = 16
NEAREST, RANDOM = 32, 16
SLACK = 1.2

#: Steps of the greedy search, and how far below the wanted similarity it still widens.
STEPS = 24
MARGIN = 0.05

#: Vectors compared with all others to audit the links, and the share of links that must be found.
AUDIT_ROWS = 200
RECALL = 0.98


def neighbours(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (from, to) of a pruned graph, from all similarities of a shard's vectors.

    Candidates are taken from near to far.  One that is much closer to a neighbour already kept than
    to the vector itself is left out, so the kept ones point in different directions.
    """
    n = len(near)
    k = min(NEAREST, n - 1)
    own = np.arange(n)
    nearest = np.argpartition(-near, k, axis=1)[:, : k + 1]
    random = np.random.default_rng(n).integers(0, n, min(RANDOM, n))
    found = np.hstack([nearest, np.tile(random, (n, 1))])
    order = np.argsort(-np.take_along_axis(near, found, axis=1), axis=1, kind="stable")
    found = np.take_along_axis(found, order, axis=1)
    gap = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, found, axis=1), 0))
    open_ = found != own[:, None]
    edges, degree = [], np.zeros(n, np.int64)
    for t in range(found.shape[1]):
        kept = np.flatnonzero(open_[:, t] & (degree < DEGREE))
        edges.append(np.array([kept, found[kept, t]]))
        degree[kept] += 1
        between = np.sqrt(np.maximum(2 - 2 * near[found[kept, t][:, None], found[kept]], 0))
        open_[kept] &= SLACK * between > gap[kept]
    a, b = np.concatenate(edges, axis=1)
    return a, b


def search(near: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """For every vector, the places that its search over the edges (a, b) reaches."""
    n = len(near)
    edges = np.unique(np.concatenate([a * n + b, b * n + a]))
    starts, to = np.searchsorted(edges, np.arange(n + 1) * n), edges % n

    def expand(rows, places):
        sizes = starts[places + 1] - starts[places]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(starts[places] - ends + sizes, sizes)
        seen[np.repeat(rows, sizes), to[at]] = True
        done[rows, places] = True

    seen, done = np.zeros((n, n), bool), np.zeros((n, n), bool)
    seen[:, near.sum(axis=1).argmax()] = True
    for _ in range(STEPS):
        ahead = np.where(seen & ~done, near, -2)
        best = ahead.argmax(axis=1)
        rows = np.flatnonzero(ahead[np.arange(n), best] > -2)
        expand(rows, best[rows])
    wide = near >= least
    while len((left := np.nonzero(seen & ~done & wide))[0]):
        expand(*left)
    return seen


def _vectors(row: pa.Array) -> np.ndarray:
    """Unit vectors of a gathered row, in double precision."""
    return unit(np.frombuffer(b"".join(row.field("vector").to_pylist()), np.float64).reshape(len(row), -1))


def _similarities(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float32)
    return vectors @ vectors.T


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adjacency lists of each shard's graph."""
    for batch in batches:
        for k in range(len(batch)):
            row = batch.column("members")[k].values
            nodes = row.field("node").to_numpy()
            a, b = neighbours(_similarities(_vectors(row)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["node", "neighbour"])


def _found(similarity: float):
    """Links found by searching each shard, counted in the first cluster that both vectors share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row, cluster = batch.column("members")[k].values, batch.column("cluster")[k].as_py()
                yield linked_rows(*links_in(row, cluster))

    def links_in(row, cluster):
        vectors = _vectors(row)
        near = _similarities(vectors)
        nodes, a, b = members(row)
        lists = row.field("neighbours")
        order = np.argsort(nodes)
        to = lists.flatten().to_numpy()
        source = np.repeat(np.arange(len(nodes)), lists.value_lengths().to_numpy())
        at = np.minimum(np.searchsorted(nodes[order], to), len(nodes) - 1)
        here = nodes[order][at] == to
        reached = search(near, source[here], order[at[here]], similarity - MARGIN)
        fits = (near[a, b] >= similarity - 1e-4) & (reached[a, b] | reached[b, a])
        a, b = a[fits], b[fits]
        clusters = np.array(row.field("clusters").to_pylist())
        keep = np.zeros(len(a), bool)
        for start in range(0, len(a), 100_000):
            part = slice(start, start + 100_000)
            x, y = clusters[a[part]], clusters[b[part]]
            shared = np.where((x[:, :, None] == y[:, None, :]).any(axis=2), x, np.iinfo(np.int64).max).min(axis=1)
            exact = np.einsum("ij,ij->i", vectors[a[part]], vectors[b[part]])
            keep[part] = (shared == cluster) & (exact >= similarity)
        return nodes, row.field("copies").to_numpy(), a[keep], b[keep]

    return run


def _valid(rows: DataFrame, vector_column: str) -> DataFrame:
    """``vector`` in double precision, null where the row cannot link with anything."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    some = F.exists(vector, lambda x: x != 0)
    return rows.withColumn("vector", F.when(finite & some, vector))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [x.values.to_numpy().tobytes() for x in batch.column("vector")]
        yield pa.RecordBatch.from_arrays([batch.column("item"), batch.column("node"), pa.array(packed, pa.binary())], ["item", "node", "vector"])


def _centres(distinct: DataFrame, n: int) -> np.ndarray:
    """Cluster centres: sampled vectors moved to the middle of those nearest to them."""
    draw = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE_ROWS / n)
    sample = sorted(x["vector"] for x in distinct.filter(draw).select("vector").collect())
    sample = unit(np.frombuffer(b"".join(sample), np.float64).reshape(len(sample), -1)).astype(np.float32)
    k = min(MOST_CENTRES, len(sample), n * OVERLAP // SHARD_ROWS + 1)
    centres = np.random.default_rng(7).choice(sample, k, replace=False)
    for _ in range(4):
        nearest = np.concatenate([(x @ centres.T).argmax(axis=1) for x in np.array_split(sample, 1 + len(sample) // 1000)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = unit(np.where((sums != 0).any(axis=1, keepdims=True), sums, centres))
    return centres


def blocks_of(size: Column) -> Column:
    """Blocks of a cluster, so that neither a whole cluster nor two blocks exceed 2 * SHARD_ROWS by much."""
    return F.when(size <= 2 * SHARD_ROWS, 1).otherwise(F.ceil(size / SHARD_ROWS))


def _links(distinct: DataFrame, centres: np.ndarray, overlap: int, similarity: float) -> DataFrame:
    overlap = min(overlap, len(centres))
    shared = distinct.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                vectors = np.frombuffer(b"".join(part.column("vector").to_pylist()), np.float64).reshape(len(part), -1)
                near = unit(vectors).astype(np.float32) @ shared.value.T
                best = np.argpartition(-near, overlap - 1, axis=1)[:, :overlap].astype(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(best), pa.list_(pa.int64()))], [*part.schema.names, "clusters"])

    placed = stored(distinct.mapInArrow(assign, "node long, copies long, vector binary, clusters array<long>"), "placed-vectors")
    places = placed.select("*", F.explode("clusters").alias("cluster"))
    sizes = places.groupBy("cluster").agg(F.count("*").alias("size"))
    blocks = blocks_of(F.col("size"))
    shards = in_blocks(places.join(sizes, "cluster"), "cluster", blocks, ["vector"])
    edges = shards.select("members").mapInArrow(_lists, "node long, neighbour long")
    lists = edges.groupBy("node").agg(F.collect_set("neighbour").alias("neighbours"))
    known = places.join(sizes, "cluster").join(lists, "node")
    shards = in_blocks(known, "cluster", blocks, ["vector", "copies", "clusters", "neighbours"])
    return stored(shards.select("cluster", "members").mapInArrow(_found(similarity), LINKS), "vector-links")


def audit(distinct: DataFrame, links: DataFrame, n: int, similarity: float) -> float:
    """Share of the links of AUDIT_ROWS linked vectors (about) that ``links`` has, by comparing them with all.

    Half of the sample is drawn from all vectors and half from those with links.
    """
    draw = lambda rows, size: rows.filter(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1_000_000)) < 1_000_000 * min(1.0, AUDIT_ROWS / 2 / max(size, 1)))
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = draw(counted.select("node"), counted.count())
    chosen = draw(distinct.select("node"), n).union(linked).distinct()
    chosen = distinct.join(chosen, "node").join(counted, "node", "left").select("node", "vector", F.coalesce("links", F.lit(0)).alias("links")).collect()
    if not chosen:
        return 1.0
    nodes = np.array([x["node"] for x in chosen])
    wanted = unit(np.frombuffer(b"".join(x["vector"] for x in chosen), np.float64).reshape(len(chosen), -1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(nodes))
        for batch in batches:
            own = unit(np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.float64).reshape(len(batch), -1))
            near = (own @ wanted.T >= similarity) & (batch.column("node").to_numpy()[:, None] != nodes)
            total += batch.column("copies").to_numpy() @ near
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(nodes))), pa.array(total)], ["i", "links"])

    true = distinct.select("node", "copies", "vector").mapInArrow(count, "i long, links double").groupBy("i").agg(F.sum("links")).collect()
    total = sum(x[1] for x in true)
    return sum(x["links"] for x in chosen) / total if total else 1.0


def _classes(valid: DataFrame, similarity: float) -> DataFrame:
    """(``item``, ``class_id``, ``n_links``) of vectors of one length."""
    items = valid.select("item", F.xxhash64("vector").alias("node"), "vector")
    items = stored(items.mapInArrow(_packed, "item long, node long, vector binary"), "vectors")
    distinct = stored(items.groupBy("node").agg(F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    n = distinct.count()
    centres, overlap = _centres(distinct, n), OVERLAP
    links = _links(distinct, centres, overlap, similarity)
    while overlap < len(centres) and audit(distinct, links, n, similarity) < RECALL:
        overlap *= 2
        links = _links(distinct, centres, overlap, similarity)
    return classes_of(items.select("item", "node"), links)


def near_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per vector: id, ``n_links`` (other vectors at least ``similarity`` alike by cosine),
    ``component_id`` (least id reached over any number of links) and ``kept`` (it is the component's own id).
    """
    valid = _valid(rows.select(F.col(id_column).cast("long").alias("item"), F.col(vector_column)), vector_column)
    sizes = valid.filter("vector is not null").groupBy(F.size("vector").alias("size")).count()
    shared = [r["size"] for r in sizes.filter("count > 1").orderBy("size").collect()]  # one row per vector length
    usable = F.coalesce(F.size("vector").isin(shared), F.lit(False))
    alone = valid.filter(~usable).select("item", F.col("item").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    for size in shared:
        alone = _classes(valid.filter(F.size("vector") == size), similarity).union(alone)
    return alone.select(
        F.col("item").alias(id_column),
        "n_links",
        F.col("class_id").alias("component_id"),
        (F.col("item") == F.col("class_id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of every row of ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
