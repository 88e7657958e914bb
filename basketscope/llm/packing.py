"""Packing documents into training batches with little padding.

The lengths of all documents form one histogram.  Dynamic programming over
it chooses the bucket boundaries that minimise padding when every sequence
is padded to its bucket's boundary.  Inside a bucket, batches hold as many
sequences as the token budget allows at that padded length.

Lengths are counted in words (runs between ASCII white space).  A document
longer than the longest sequence is cut into consecutive sequences, so no
word is lost.

Odd input: null and blank texts have no words and get no sequence; repeated
ids are packed like any other row; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketscope.llm.blocks import stored
from basketscope.llm.quality_rules import BREAK_CHARACTERS, BREAKS

#: Words in the longest sequence, words (with padding) in a batch, and number of length buckets.
LONGEST = 2048
BATCH_WORDS = 16384
BUCKETS = 12

#: Sequences numbered together by one task; a bucket has as many such groups as it needs.
GROUP_ROWS = 100_000


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Boundaries (longest length of each bucket) with the least padding in all.

    ``lengths`` are distinct and rising.  best[j] is the least number of padded words for the
    first j lengths with the buckets used so far; the last bucket then covers lengths i to j-1.
    """
    n = len(lengths)
    total = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    best = np.full(n + 1, np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        costs = best[:-1, None] + (total[None, 1:] - total[:-1, None]) * lengths[None, :]
        costs[np.tril_indices(n, -1)] = np.inf
        cut = costs.argmin(axis=0)
        best = np.concatenate([[np.inf], costs[cut, np.arange(n)]])
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        ends.append(int(lengths[j - 1]))
        j = int(cut[j - 1])
        if j == 0:
            break
    return ends[::-1]


def _sequences(docs: DataFrame, id_column: str, text_column: str, longest: int) -> DataFrame:
    """One row per sequence: document, its place in the document, first word and number of words."""
    trimmed = F.btrim(F.coalesce(F.col(text_column), F.lit("")), F.lit(BREAK_CHARACTERS))
    words = F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, BREAKS)))
    return (
        docs.select(F.col(id_column).alias("doc"), words.alias("words"))
        .filter("words > 0")
        .select("doc", "words", F.explode(F.sequence(F.lit(0), F.floor((F.col("words") - 1) / longest))).alias("part"))
        .select(
            "doc",
            F.col("part").cast("int").alias("part"),
            (F.col("part") * longest).cast("long").alias("first_word"),
            F.least(F.lit(longest), F.col("words") - F.col("part") * longest).cast("int").alias("n_words"),
        )
    )


def pack(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest: int = LONGEST,
    batch_words: int = BATCH_WORDS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """One row per sequence with its bucket's padded length and its batch.

    Rows with equal ``padded_words`` and ``batch`` form a batch, and ``slot`` is the row's place
    in it.  Every batch but the last of a bucket is full.
    """
    if batch_words < longest:
        raise ValueError("a batch must hold the longest sequence")
    sequences = stored(_sequences(docs, id_column, text_column, longest), "sequences")

    histogram = sequences.groupBy("n_words").count().orderBy("n_words").collect()  # at most ``longest`` rows
    lengths = np.array([x["n_words"] for x in histogram], np.int64)
    counts = np.array([x["count"] for x in histogram], np.int64)
    ends = bucket_lengths(lengths, counts, buckets) if len(lengths) else [longest]

    padded = F.element_at(F.filter(F.array(*map(F.lit, ends)), lambda end: end >= F.col("n_words")), 1)
    groups = int(counts.sum()) // GROUP_ROWS + 16
    placed = sequences.select(
        "*", padded.alias("padded_words"), F.pmod(F.xxhash64("doc", "part"), F.lit(groups)).alias("grp")
    )
    sizes = placed.groupBy("padded_words", "grp").count()
    before = Window.partitionBy("padded_words").orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("padded_words", "grp", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    own = Window.partitionBy("padded_words", "grp").orderBy("doc", "part")
    number = F.col("offset") + F.row_number().over(own) - 1
    capacity = F.floor(F.lit(batch_words) / F.col("padded_words"))
    return placed.join(offsets, ["padded_words", "grp"]).select(
        F.col("doc").alias(id_column),
        "part",
        "first_word",
        "n_words",
        "padded_words",
        F.floor(number / capacity).alias("batch"),
        (number % capacity).cast("int").alias("slot"),
    )


def document_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Training batches of every row of ``documents``."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"))
