"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed character trigrams.
Each language is described by a few centroids, found by clustering a
bounded sample of its labelled texts, so that different kinds of text in
one language do not blur together.  The nearest centroid by cosine gives
the language; ``rejected`` marks texts farther from it than nearly all of
that language's own samples.

Odd input: texts that are null or have no letter give ``und`` and score 0;
rows without a language are predicted but not learned from; an empty table
gives an empty result; with nothing to learn from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscope.llm.blocks import stored
from basketscope.llm.ngram_vectors import SLOTS, inverse_frequency, tf_idf, trigram_counts, unit

#: Labelled texts learned from per language (about), and centroids per language.
SAMPLE_ROWS = 500
CENTROIDS = 5

#: A text is rejected below this share of the similarity that 99 of 100 sample texts reach.
REJECT_BELOW = 0.8


def cluster(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit rows by cosine; each new start is the row farthest from those before it."""
    centres = [rows.mean(axis=0)]
    for _ in range(min(k, len(rows)) - 1):
        centres.append(rows[(rows @ np.array(centres).T).max(axis=1).argmin()])
    centres = unit(np.array(centres))
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = unit(np.array([rows[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


def _sample(labelled: DataFrame) -> DataFrame:
    """About SAMPLE_ROWS texts of each language, written once so that later steps see the same rows."""
    sizes = {x["lang"]: x["count"] for x in labelled.groupBy("lang").count().collect()}
    rates = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, SAMPLE_ROWS / n))] or [F.lit(""), F.lit(0.0)])
    draw = F.pmod(F.xxhash64("doc"), F.lit(1_000_000)) / 1_000_000
    return stored(labelled.filter(draw < F.element_at(rates, F.col("lang"))).select("lang", "text"), "language-sample")


def _vectors(texts: pd.Series) -> np.ndarray:
    return np.concatenate([counts for _, _, counts in trigram_counts(pa.array(texts, pa.large_string()), lower=True)])


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Languages, slot weights, centroids (languages x CENTROIDS x SLOTS) and rejection limits.

    ``labelled`` has ``doc``, ``text`` and a non-null ``lang``.  Each language is clustered by a task
    of its own over its bounded sample; only slot counts and centroids reach the driver.
    """
    sample = _sample(labelled)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        hits = (_vectors(rows["text"]) > 0).sum(axis=0).astype(np.int64)
        return pd.DataFrame({"texts": [len(rows)], "hits": [hits.tolist()]})

    hits = sample.groupBy("lang").applyInPandas(found, "texts long, hits array<long>").collect()
    if not hits:
        return [], np.ones(SLOTS, np.float32), np.zeros((0, CENTROIDS, SLOTS), np.float32), np.zeros(0)
    weights = inverse_frequency(np.sum([x["hits"] for x in hits], axis=0), sum(x["texts"] for x in hits))

    def centres(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = tf_idf(_vectors(rows["text"]), weights)
        own = cluster(vectors, CENTROIDS)
        own = np.resize(own, (CENTROIDS, SLOTS)).astype(np.float32)
        limit = REJECT_BELOW * float(np.percentile((vectors @ own.T).max(axis=1), 1))
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "centres": [own.tobytes()], "least": [limit]})

    rows = sample.groupBy("lang").applyInPandas(centres, "lang string, centres binary, least double").collect()
    rows.sort(key=lambda x: x["lang"])
    centroids = np.array([np.frombuffer(x["centres"], np.float32).reshape(CENTROIDS, SLOTS) for x in rows])
    return [x["lang"] for x in rows], weights, centroids, np.array([x["least"] for x in rows])


def identify(
    docs: DataFrame,
    learn_from: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """One row per document: id, ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected``.

    Languages are learned from the rows where ``learn_from`` is true and the language is known.
    """
    spark = docs.sparkSession
    known = docs.filter(learn_from & F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    languages, weights, centroids, limits = fit(
        known.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    )
    model = spark.sparkContext.broadcast((weights, centroids.reshape(-1, SLOTS).T.copy(), limits))
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, centres, limits = model.value
        for batch in batches:
            best, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for first, last, counts in trigram_counts(batch.column("text"), lower=True):
                near = (tf_idf(counts, weights) @ centres).reshape(last - first, -1, CENTROIDS).max(axis=2)
                best[first:last], score[first:last] = near.argmax(axis=1), near.max(axis=1)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            names = pa.array([languages[i] if ok else "und" for i, ok in zip(best.tolist(), lettered)], pa.string())
            score = np.where(lettered, np.clip(score, 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), names, pa.array(score), pa.array(~lettered | (score < limits[best]))],
                ["doc", "lang_pred", "score", "rejected"],
            )

    lettered = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"), lettered.alias("lettered"))
    if not languages:
        return rows.select(F.col("doc").alias(id_column), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    result = rows.mapInArrow(run, f"doc {id_type}, lang_pred string, score double, rejected boolean")
    return result.withColumnRenamed("doc", id_column)


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` even parts, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = in_fold("doc_id", 5, 0)
    return identify(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
