"""Quality classification of documents by votes of their nearest labelled neighbours.

Labelled documents become TF-IDF vectors of hashed character trigrams, with
further terms for how varied and how long the text is.  A truncated
singular value decomposition turns them into short latent-semantic
vectors.  These are broadcast (their number is bounded), and every document
is compared with all of them by exact cosine, in blocks.  The nearest ones
vote with their labels, weighted by similarity.

Odd input: null and empty texts are scored like any text, from their length
term alone; documents without labels are scored but not learned from; a
document with several labels counts with the lowest; an empty table gives
an empty result; with nothing to learn from, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscope.llm.language_id import in_fold
from basketscope.llm.ngram_vectors import SLOTS, inverse_frequency, trigram_counts, unit

#: Labelled documents of each label that take part (about), length of the latent vectors, and voters.
SAMPLE_ROWS = 1500
LATENT = 96
VOTERS = 15

#: A document is predicted to be good from this score on.
ACCEPT_FROM = 0.3

_STEPS = 16


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Trigram counts followed by terms for variety (distinct trigrams against all) and length."""
    for first, last, counts in trigram_counts(texts, lower=False):
        total, distinct = counts.sum(axis=1), (counts > 0).sum(axis=1)
        expected = SLOTS / 4 * (1 - np.exp(-total / (SLOTS / 4)))
        variety = np.clip(distinct / np.maximum(expected, 1) * 8, 0, _STEPS - 1).astype(int)
        length = np.clip(np.log2(1 + total), 0, _STEPS - 1).astype(int)
        shape = np.zeros((last - first, 2 * _STEPS), np.float32)
        rows = np.arange(last - first)
        shape[rows, variety], shape[rows, _STEPS + length] = 1, 0.5
        yield first, last, np.hstack([counts, shape])


def _weighted(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit trigram vectors beside the shape terms."""
    return unit(np.hstack([unit(np.log1p(terms[:, :SLOTS]) * weights), 0.5 * terms[:, SLOTS:]]))


def latent_axes(rows: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` leading right singular vectors of ``rows``, by subspace iteration."""
    size = min(size, *rows.shape)
    basis = np.random.default_rng(5).standard_normal((rows.shape[0], size)).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(rows @ (rows.T @ basis))[0]
    return np.linalg.qr(rows.T @ basis)[0]


def fit(docs: DataFrame, labels: DataFrame) -> tuple | None:
    """Slot weights, latent axes, latent vectors and labels of a bounded sample of labelled documents.

    ``docs`` has ``doc`` and ``text``, ``labels`` has ``doc`` and ``label`` (0 or 1).  The sample of
    labels is bounded, so it is broadcast to the scan of the documents.
    """
    labels = labels.filter("doc is not null and label is not null").groupBy("doc").agg(F.min("label").alias("label"))
    sizes = {x["label"]: x["count"] for x in labels.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("doc"), F.lit(1_000_000)) / 1_000_000
    rate = F.lit(0.0)
    for label in (0, 1):
        rate = F.when(F.col("label") == label, min(1.0, SAMPLE_ROWS / sizes.get(label, 1))).otherwise(rate)
    sample = docs.join(F.broadcast(labels.filter(draw < rate)), "doc").select("label", "text")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, rows in _terms(batch.column("text")):
                packed = [np.minimum(row, 65504).astype(np.float16).tobytes() for row in rows]
                yield pa.RecordBatch.from_arrays([batch.column("label")[first:last], pa.array(packed, pa.binary())], ["label", "terms"])

    found = sample.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(terms, "label int, terms binary").collect()
    if not found:
        return None
    found.sort(key=lambda x: (x["label"], x["terms"]))
    rows = np.array([np.frombuffer(x["terms"], np.float16) for x in found]).astype(np.float32)
    weights = inverse_frequency((rows[:, :SLOTS] > 0).sum(axis=0), len(rows))
    rows = _weighted(rows, weights)
    axes = latent_axes(rows, LATENT)
    return weights, axes, unit(rows @ axes), np.array([x["label"] for x in found], np.float32)


def votes(near: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Share of label 1 among each row's VOTERS most similar neighbours, weighted by similarity."""
    k = min(VOTERS, near.shape[1])
    nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, nearest, axis=1), 1e-3) ** 4
    return (weight * labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (``doc``, ``text`` and others) with ``score``, from 0 to 1, instead of ``text``."""
    model = fit(docs.select("doc", "text"), labels)
    kept = [f for f in docs.schema.fields if f.name != "text"]
    if model is None:
        return docs.select(*[f.name for f in kept], F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, axes, neighbours, labels = shared.value
        for batch in batches:
            result = np.zeros(len(batch))
            for first, last, terms in _terms(batch.column("text")):
                near = unit(_weighted(terms, weights) @ axes) @ neighbours.T
                result[first:last] = votes(near, labels)
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(result)], [*(f.name for f in kept), "score"])

    schema = docs.select(*[f.name for f in kept], F.lit(0.5).alias("score")).schema
    return docs.mapInArrow(run, schema)


def _labels(labels: DataFrame, learn_from: Column) -> DataFrame:
    return labels.filter(learn_from).select(F.col("doc_id").alias("doc"), F.col("quality").alias("label"))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to be good, with all their columns."""
    rows = docs.select(
        F.col("doc_id").alias("doc"), F.struct(*[docs[c] for c in docs.columns]).alias("own"), F.col("text").alias("text")
    )
    return score(rows, _labels(labels, ~in_fold("doc_id", 5, 0))).filter(F.col("score") >= ACCEPT_FROM).select("own.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every row of ``documents``, learned from four fifths of ``labels``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(F.col("doc_id").alias("doc"), "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = in_fold("doc_id", 5, 0)
    return score(docs, _labels(labels, ~held_out)).select(
        F.col("doc").alias("doc_id"),
        F.coalesce(F.crc32(F.col("doc").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"),
    )
