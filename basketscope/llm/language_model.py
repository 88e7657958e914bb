"""Scores texts by a bigram language model with deleted interpolation.

The probability of a word is a mixture of three estimates: how often it
follows the word before it, how often it occurs at all, and an even share
for any word.  The mixture depends on how often the word before it was
seen: contexts fall into frequency buckets, and each bucket's weights are
learned by expectation-maximisation on texts that are left out of the
counts meanwhile.

Counting covers the whole corpus.  Texts are gathered into chunks of a few
megabytes.  A chunk sends its distinct words and word pairs once, packed,
to the task that sums their share of all keys, and gets the totals back in
the order sent.  So what is exchanged grows with the distinct pairs of a
chunk, not with every occurrence, and no table of counts is ever broadcast.

Words are runs between ASCII white space with A to Z in lower case; one end
token closes each text.

Odd input: null and empty texts consist of the end token; null ids stay null;
repeated rows count as often as they occur; with nothing to learn from, every word gets
the even share; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscope.llm.blocks import stored
from basketscope.llm.language_id import in_fold
from basketscope.llm.word_hashes import hash_words, mix, pieces, text_buffer

#: Bytes of text in a chunk, and words counted together by one task (about).
CHUNK_BYTES = 8 << 20
TASK_WORDS = 3_000_000

#: One training text in this many is left out of the counts to learn the mixture weights.
TUNING_SHARE = 10

#: Context-frequency buckets: 0, 1, 2-3, 4-7, ... occurrences, the last open.
CONTEXTS = 24

_END = np.uint64(0xD6E8FEB86659FD93)
SCORED, COUNTED, TUNING = 0, 1, 2


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size, codec="zstd"), kind)


def _pack(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8, "little") + pa.compress(np.ascontiguousarray(values), codec="zstd", asbytes=True)


_CHUNK = "chunk long, part int, docs array<long>, lengths binary, text binary, words long"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the same part gathered into chunks, compressed.

    A chunk's id is drawn at random, so chunks are written before they are used.
    """
    for batch in batches:
        parts = batch.column("part").to_numpy()
        for part in np.unique(parts):
            own = batch.filter(pa.array(parts == part))
            data, offsets = text_buffer(own.column("text"))
            for first, last in pieces(offsets, CHUNK_BYTES):
                text = data[offsets[first] : offsets[last]]
                _, counts = hash_words(own.column("text")[first:last])
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "chunk": int.from_bytes(os.urandom(8), "little") >> 1,
                            "part": int(part),
                            "docs": own.column("doc")[first:last].to_pylist(),
                            "lengths": _pack(np.diff(offsets[first : last + 1])),
                            "text": _pack(text),
                            "words": int(counts.sum()) + last - first,
                        }
                    ],
                    pa.schema(
                        [("chunk", pa.int64()), ("part", pa.int32()), ("docs", pa.list_(pa.int64()))]
                        + [("lengths", pa.binary()), ("text", pa.binary()), ("words", pa.int64())]
                    ),
                )


class Chunk:
    """The words of a chunk, and its distinct words and word pairs in the order they are sent."""

    def __init__(self, lengths: bytes, text: bytes, tasks: int):
        lengths, text = _unpack(lengths, np.int64), _unpack(text, np.uint8)
        offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64))
        texts = pa.Array.from_buffers(pa.large_string(), len(lengths), [None, offsets, pa.py_buffer(text)])
        words, counts = hash_words(texts, lower=True)
        self.sizes = counts + 1
        self.ends = np.cumsum(self.sizes)
        tokens = np.full(len(words) + len(counts), _END)
        inner = np.ones(len(tokens), bool)
        inner[self.ends - 1] = False
        tokens[inner] = words
        context = np.concatenate([[_END], tokens[:-1]])
        self.words, self.word, self.word_counts = self._distinct(tokens, tasks)
        self.pairs, self.pair, self.pair_counts = self._distinct(mix(context * np.uint64(3) + tokens), tasks)
        end = self.word[self.ends[:1] - 1]
        self.context = np.concatenate([end, self.word[:-1]])

    @staticmethod
    def _distinct(keys: np.ndarray, tasks: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Distinct keys by the task that counts them, each key's place among all of them, and counts."""
        found, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        task = (found % np.uint64(tasks)).astype(np.int64)
        order = np.argsort(task, kind="stable")
        moved = np.empty(len(order), np.int64)
        moved[order] = np.arange(len(order))
        return np.split(found[order], np.searchsorted(task[order], np.arange(1, tasks))), moved[place], counts[order]


def _requests(tasks: int) -> Callable:
    """Distinct words and pairs of each chunk with their counts, one row for each task that sums them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk, rows = Chunk(row["lengths"], row["text"], tasks), []
                for pairs, keys, counts in ((False, chunk.words, chunk.word_counts), (True, chunk.pairs, chunk.pair_counts)):
                    start = 0
                    for task, own in enumerate(keys):
                        if len(own):
                            sent = _pack(counts[start : start + len(own)].astype(np.uint32))
                            rows.append((task, row["chunk"], row["part"], pairs, _pack(own), sent))
                        start += len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()))],
                    ["task", "chunk", "part", "pairs", "keys", "counts"],
                )

    return run


def _totals(rows: pa.Table) -> pa.Table:
    """Sums the counts of one task's share of keys, and answers every row in its own order.

    ``totals`` counts all training texts, ``others`` those outside the tuning part.  A row without
    a chunk holds the number of distinct training words.
    """
    answers = []
    for pairs in (False, True):
        own = [x for x in rows.to_pylist() if x["pairs"] == pairs]
        if not own:
            continue
        keys = [_unpack(x["keys"], np.uint64) for x in own]
        counts = np.concatenate([_unpack(x["counts"], np.uint32) for x in own])
        part = np.repeat([x["part"] for x in own], [len(x) for x in keys])
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, counts * (part != SCORED), len(found)).astype(np.int64)
        others = np.bincount(place, counts * (part == COUNTED), len(found)).astype(np.int64)
        start = 0
        for x, sent in zip(own, keys):
            at = place[start : start + len(sent)]
            start += len(sent)
            left_out = _pack(others[at]) if x["part"] == TUNING else None
            answers.append((x["chunk"], x["task"], pairs, _pack(totals[at]), left_out, None))
        if not pairs:
            answers.append((None, None, None, None, None, int((totals > 0).sum())))
    types = (pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.int64())
    return pa.table([pa.array(x, t) for x, t in zip(zip(*answers), types)], ["chunk", "task", "pairs", "totals", "others", "distinct"])


def estimates(word: np.ndarray, context: np.ndarray, pair: np.ndarray, total: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Context bucket, and the three estimates, of each word from its counts."""
    bucket = np.minimum(np.ceil(np.log2(context + 1)), CONTEXTS - 1).astype(np.int64)
    parts = np.empty((3, len(word)))
    parts[0], parts[1], parts[2] = pair / np.maximum(context, 1), word / max(total, 1), 1 / (distinct + 1)
    return bucket, parts


def mixture_weights(bucket: np.ndarray, parts: np.ndarray, counts: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Weights (CONTEXTS x 3) that make the left-out words likeliest, by expectation-maximisation.

    One imagined word per estimate keeps each weight above zero.
    """
    weights = np.full((CONTEXTS, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[bucket].T * parts
        share *= counts / share.sum(axis=0)
        sums = np.stack([np.bincount(bucket, x, CONTEXTS) for x in share], axis=1) + 1
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _answered(row: dict, tasks: int, column: str) -> tuple[Chunk, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk with the counts of each of its words, their contexts and pairs."""
    answers = sorted(row["answers"], key=lambda x: (x["pairs"], x["task"]))
    chunk = Chunk(row["lengths"], row["text"], tasks)
    words = np.concatenate([_unpack(x[column], np.int64) for x in answers if not x["pairs"]])
    pairs = np.concatenate([_unpack(x[column], np.int64) for x in answers if x["pairs"]])
    return chunk, words[chunk.word], words[chunk.context], pairs[chunk.pair]


#: Steps per factor of ten in which left-out words with like estimates are counted together.
_FINE = 20


def _cells(tasks: int, total: int, distinct: int) -> Callable:
    """Number of left-out words by context bucket and rounded estimates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, word, context, pair = _answered(row, tasks, "others")
                bucket, parts = estimates(word, context, pair, total, distinct)
                fine = np.round(-np.log10(np.maximum(parts[:2], 1e-20)) * _FINE).astype(np.int64)
                cells, counts = np.unique(np.array([bucket, *fine]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*cells, counts)], ["bucket", "pair", "word", "n"])

    return run


def _scores(tasks: int, total: int, distinct: int, weights: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk, word, context, pair = _answered(row, tasks, "totals")
                bucket, parts = estimates(word, context, pair, total, distinct)
                starts = chunk.ends - chunk.sizes
                model = np.add.reduceat(np.log10((weights[bucket].T * parts).sum(axis=0)), starts)
                base = np.add.reduceat(np.log10((word + 1) / (total + distinct + 1)), starts)
                known = np.add.reduceat((word > 0).astype(np.int64), starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (pa.array(row["docs"], pa.int64()), chunk.sizes, known, base, model)],
                    ["doc", "n_tokens", "n_known", "base_score", "score"],
                )

    return run


def score(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the log10 probability of its whole text.

    ``score`` is the model's, ``base_score`` that of single words with one added to every count.
    Counts come from the rows where ``learn_from`` is true: ``train_tokens`` in all, and ``n_known`` of
    the document's ``n_tokens`` words are among them.
    """
    tuning = F.pmod(F.xxhash64(id_column), F.lit(TUNING_SHARE)) == 0
    part = F.when(~F.coalesce(learn_from, F.lit(False)), SCORED).when(tuning, TUNING).otherwise(COUNTED)
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"), part.alias("part"))
    chunks = stored(rows.mapInArrow(_chunks, _CHUNK), "text-chunks")
    words = {x["part"]: x["words"] for x in chunks.groupBy("part").agg(F.sum("words").alias("words")).collect()}
    total, tasks = words.get(COUNTED, 0) + words.get(TUNING, 0), sum(words.values()) // TASK_WORDS + 8

    requests = chunks.mapInArrow(_requests(tasks), "task int, chunk long, part int, pairs boolean, keys binary, counts binary")
    answers = "chunk long, task int, pairs boolean, totals binary, others binary, distinct long"
    answers = stored(requests.groupBy("task").applyInArrow(_totals, answers), "word-counts")
    distinct = answers.agg(F.sum("distinct")).first()[0] or 0

    def answered(own: DataFrame, column: str) -> DataFrame:
        found = answers.filter(F.col(column).isNotNull()).groupBy("chunk")
        return own.join(found.agg(F.collect_list(F.struct("task", "pairs", column)).alias("answers")), "chunk")

    left_out = answered(chunks.filter(F.col("part") == TUNING), "others")
    cells = left_out.mapInArrow(_cells(tasks, words.get(COUNTED, 0), distinct), "bucket long, pair long, word long, n long")
    cells = np.array(cells.groupBy("bucket", "pair", "word").agg(F.sum("n")).collect(), np.int64).reshape(-1, 4).T
    parts = np.array([10.0 ** (-cells[1] / _FINE), 10.0 ** (-cells[2] / _FINE), np.full(cells.shape[1], 1 / (distinct + 1))])
    weights = mixture_weights(cells[0], parts, cells[3])

    schema = "doc long, n_tokens long, n_known long, base_score double, score double"
    return answered(chunks, "totals").mapInArrow(_scores(tasks, total, distinct, weights), schema).select(
        F.col("doc").alias(id_column),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of every row of ``documents``, learned from six sevenths of them."""
    held_out = in_fold("doc_id", 7, 2)
    scores = score(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
