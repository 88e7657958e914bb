"""Near-duplicate documents: a self-join on the Jaccard similarity of their five-word shingles.

1. Each document gets MinHash values of its shingles.  Documents with the
   same shingles form one class and go on as one.
2. Classes that agree in a band of MinHash values meet in a bucket.  Pairs
   there are compared a few values at a time and dropped as soon as the
   posterior probability of reaching the threshold is too small.
3. The pairs left over connect classes into families.  Within a family the
   similarity of every pair is computed exactly from the shingles.

Buckets and families of any size are cut into blocks, and every pair of
blocks is a row of its own, so no task gathers a large group.  Links are
counted where they are found; a group of near copies is never expanded
into rows of pairs.

Odd input: a text with one to four words has one short shingle; a text
without words links with nothing; repeated rows are copies of each other;
an empty table gives an empty result; other columns are ignored by
``near_duplicates`` and kept by ``distinct_documents``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscope.llm.blocks import LINKS, classes_of, in_blocks, joined_few, linked_rows, local_roots, members, stored
from basketscope.llm.components import connected_components
from basketscope.llm.word_hashes import hash_words, mix, pieces, shingle_sets, text_buffer

WORDS = 5
SIMILARITY = 0.8

#: MinHash values per document, in bands of ROWS.  A pair at the threshold shares no band with
#: probability (1 - 0.8 ** 4) ** 20, about 3 in 100,000.
BANDS, ROWS = 20, 4
HASHES = BANDS * ROWS

#: MinHash values compared per step, and the posterior probability below which a pair is dropped.
STEP = 16
TOLERANCE = 1e-4

#: Documents and shingles in one block of a bucket or family.
BLOCK_ROWS = 512
BLOCK_SHINGLES = 1 << 19

_FACTORS = np.random.default_rng(80).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(similarity: float, tolerance: float = TOLERANCE) -> np.ndarray:
    """For n = 0, 1, ... compared values, the fewest matches at which a pair stays.

    With every similarity equally likely beforehand, m matches among n values make the density of
    the similarity x proportional to x^m (1-x)^(n-m).
    """
    x = (np.arange(4000) + 0.5) / 4000
    least = np.zeros(HASHES + 1, np.int64)
    for n in range(1, HASHES + 1):
        for m in range(n + 1):
            density = x**m * (1 - x) ** (n - m)
            if density[x >= similarity].sum() >= tolerance * density.sum():
                least[n] = m
                break
    return least


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash values (texts x HASHES) of texts with at least one shingle each."""
    starts = np.cumsum(counts) - counts
    result = np.empty((len(counts), HASHES), np.uint32)
    for i, factor in enumerate(_FACTORS):
        result[:, i] = np.minimum.reduceat((shingles * factor >> np.uint64(32)).astype(np.uint32), starts)
    return result


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shingle sets of a batch's texts in pieces, each with its first row."""
    _, offsets = text_buffer(batch.column("text"))
    for first, last in pieces(offsets):
        yield first, *shingle_sets(*hash_words(batch.column("text")[first:last]), WORDS)


def _class_keys(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit key of each text's set of shingles."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(WORDS)), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, shingles, counts in _texts(batch):
            full = np.flatnonzero(counts)
            if len(full):
                values = [x.tobytes() for x in signatures(shingles, counts[full])]
                columns = [batch.column("doc").take(pa.array(first + full)), pa.array(_class_keys(shingles, counts)[full])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(values, pa.binary())], ["doc", "node", "hashes"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, shingles, counts in _texts(batch):
            ends = np.cumsum(counts)
            sets = [shingles[end - n : end].tobytes() for end, n in zip(ends.tolist(), counts.tolist())]
            same = _class_keys(shingles, counts) == batch.column("node")[first : first + len(counts)].to_numpy()
            made = pa.RecordBatch.from_arrays(
                [batch.column(c)[first : first + len(counts)] for c in ("node", "family", "copies")]
                + [pa.array(counts), pa.array(sets, pa.binary())],
                ["node", "family", "copies", "n", "shingles"],
            )
            yield made.filter(pa.array(same))


def _likely(similarity: float):
    """Links every class of a bucket to the least class it may be similar to."""
    least = least_matches(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            lists = batch.column("members")
            for k in range(len(batch)):
                row = lists[k].values
                nodes, a, b = members(row)
                values = np.frombuffer(b"".join(row.field("hashes").to_pylist()), np.uint32).reshape(-1, HASHES)
                matches = np.zeros(len(a), np.int64)
                for start in range(0, HASHES, STEP):
                    part = values[:, start : start + STEP]
                    matches += (part[a] == part[b]).sum(axis=1)
                    stay = matches >= least[start + STEP]
                    a, b, matches = a[stay], b[stay], matches[stay]
                roots = local_roots(nodes, a, b)
                moved = roots != nodes
                found.append(np.array([nodes[moved], roots[moved]]))
            found = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    return run


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every two sets, as sums of 0/1 matrix products."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    owner, place = owner[shared[place]], (np.cumsum(shared) - 1)[place[shared[place]]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place, width = owner[order], place[order], 2048
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(place, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], place[a:b] - start] = 1
        common += part @ part.T
    return common


def _verified(similarity: float):
    """Exact links within a row of a family: their number for each class, and a root to join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            for k in range(len(batch)):
                row = lists[k].values
                nodes, a, b = members(row)
                sets = [np.frombuffer(x, np.uint64) for x in row.field("shingles").to_pylist()]
                copies = row.field("copies").to_numpy()
                sizes = np.array([len(x) for x in sets])
                common = common_shingles(sets)[a, b]
                link = common / (sizes[a] + sizes[b] - common) >= similarity
                a, b = a[link], b[link]
                yield linked_rows(nodes, copies, a, b)

    return run


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per document: id, ``class_id`` (least id it is linked to, over any number of links),
    ``n_links`` (other documents at least ``similarity`` alike) and ``kept`` (it is the class's own id).
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))

    sketches = stored(texts.mapInArrow(_sketch, "doc long, node long, hashes binary"), "sketches")
    classes = sketches.groupBy("node").agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))

    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("hashes", i * 4 * ROWS + 1, F.lit(4 * ROWS))),
    )
    one_each = sketches.groupBy("node").agg(F.first("hashes").alias("hashes"))
    places = one_each.select("node", F.explode(bands).alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    met = places.join(shared, "bucket").join(one_each, "node")
    buckets = in_blocks(met, "bucket", F.ceil(F.col("size") / BLOCK_ROWS), ["hashes"])
    likely = buckets.select("members").mapInArrow(_likely(similarity), "a long, b long")
    families = connected_components(likely)

    alike = families.union(families.select("root", "root").distinct()).toDF("node", "family").join(classes, "node")
    alike = stored(alike, "family-members")
    sets = joined_few(texts, alike, ["doc"], alike.count()).select("node", "family", "copies", "text")
    sets = stored(
        sets.mapInArrow(_shingled, "node long, family long, copies long, n long, shingles binary").dropDuplicates(["node"]),
        "shingle-sets",
    )
    sizes = sets.groupBy("family").agg(F.count("*").alias("size"), F.sum("n").alias("total"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_ROWS, F.col("total") / BLOCK_SHINGLES))
    groups = in_blocks(sets.join(sizes, "family"), "family", blocks, ["copies", "shingles"])
    links = stored(groups.select("members").mapInArrow(_verified(similarity), LINKS), "links")

    alone = texts.filter(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return (
        classes_of(sketches.select(F.col("doc").alias("item"), "node"), links)
        .toDF("doc", "class_id", "n_links")
        .union(alone.select("doc", F.col("doc").alias("class_id"), F.lit(0).cast("long")))
        .select(F.col("doc").alias(id_column), "class_id", "n_links", (F.col("doc") == F.col("class_id")).alias("kept"))
    )


def distinct_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each class of near duplicates, with all its columns: the one with the least id.

    Rows are told apart by id and text, so null and repeated ids lose no text.
    """
    row = F.xxhash64(id_column, text_column).alias("row")
    rows = docs.select(row, F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    classes = near_duplicates(rows, "row", "text").select("row", "class_id").distinct()
    least = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("least")
    kept = rows.select("row", "id").join(classes, "row").groupBy("class_id").agg(least).select("least.row")
    whole = docs.select(row, F.struct(*[docs[c] for c in docs.columns]).alias("own"))
    return whole.join(kept, "row").dropDuplicates(["row"]).select("own.*")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate classes of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
