"""Draws the documents of a corpus that are most like a target set, in proportion to their importance.

Word features are hashed into buckets (``feature_buckets``).  A bucket's gain is the logarithm of how
much more frequent it is in the target than in the corpus.  A document weighs the mean gain of its
features; with a random Gumbel term added, the highest scores are a draw without replacement in which
heavier documents are likelier.  The random term depends on the seed and the id alone.

Counts cover all texts of both tables.  Only one number per bucket goes through the driver.

Odd input: null texts and texts without a word have no features, weigh 0 and can't be drawn; a null id
draws like the empty text; repeated rows are documents of their own and have ranks of their own; texts
of any length count whole; with an empty target, gains compare the corpus with an even spread; an empty
corpus gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscope.llm.blocks import stored
from basketscope.llm.encoders import in_slices
from basketscope.llm.feature_buckets import word_features
from basketscope.operators.ranking import number_rows

BUCKETS = 10_000
LONGEST = 1
SHARE = 10
LEAST_WORDS = 20
SEED = "2024"


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all ``texts`` (one string column) fall into each bucket."""
    column = texts.columns[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in in_slices(batch, column):
                found += np.bincount(word_features(part.column(column), longest)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    s_all, t_all, n = float(corpus.sum()), float(target.sum()), len(corpus)
    ratios = ((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def gumbel(key: Column, seed: str = SEED) -> Column:
    """Thousandths of a Gumbel variate made from ``key``, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    share: int = SHARE,
    buckets: int = BUCKETS,
    longest: int = LONGEST,
    least_words: int = LEAST_WORDS,
    seed: str = SEED,
) -> DataFrame:
    """(``id``, ``n_words``, ``n_features``, ``weight``, ``score``, ``rank``) of every row of ``docs``.

    ``target`` has its texts in ``text_column`` too.  Of the documents with at least ``least_words``
    words, ``share`` percent are drawn.  ``rank`` counts them from the highest score on, the smaller id
    first where scores tie; it is null for the others.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(
        bucket_counts(rows.select("text"), buckets, longest), bucket_counts(target.select(text_column), buckets, longest)
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                checksums, text, words = word_features(part.column("text"), longest)
                features = np.bincount(text, minlength=len(part))
                # Whole numbers this small are exact in doubles.
                total = np.bincount(text, gains[checksums % buckets], len(part)).astype(np.int64)
                columns = [words, features, total // np.maximum(features, 1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(x, pa.int64()) for x in columns)], ["id", "n_words", "n_features", "weight"]
                )

    weighed = rows.mapInArrow(weigh, rows.select("id").schema.add("n_words", "long").add("n_features", "long").add("weight", "long"))
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel(F.col("id"), seed)), "weighed-documents")
    fits = F.col("n_words") >= least_words
    order = [fits.desc(), F.desc("score"), F.asc("id"), F.asc("n_features"), F.asc("weight")]
    numbered = number_rows(scored, order, "place")
    drawn = numbered.filter(fits).count() * share // 100
    return numbered.select(
        "id", "n_words", "n_features", "weight", "score", F.when(fits & (F.col("place") <= drawn), F.col("place")).alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The draw from ``documents`` whose target is the texts of ``benchmark``."""
    docs, target = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    found = resample(docs, target)
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank", "n_words")
