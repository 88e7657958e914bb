"""Aligns the tokens of two tokenizers on the same texts, and finds which tokens stand for each other.

One tokenizer is byte-level BPE, the other sentencepiece with byte fallback.  Both cut a text's bytes;
where both have a cut, a group of tokens ends.  The two tokens that end there are linked.  A link counts
as often as its pair of ids is linked in the whole corpus, so the usual partner of an id stands out.

Each batch is handled as Arrow arrays: token lists are flattened with the place of their text, running
sums of token lengths give the ends, and a hash join on text and end finds common ends.  Links are
counted per batch with ``Table.group_by``, and Spark merges the counts.

The table of pairs is broadcast.  It is bounded by the vocabularies and not by the corpus: of two tokens
that end together, one ends with the other's bytes, so there are no more pairs than both vocabularies
have bytes (times two, as a byte can have two ids in one of them).

Odd input: texts that are null, empty, or that one tokenizer can't give back byte for byte have no
tokens; repeated rows count each time; texts of any length are aligned whole, each in the memory of one
task; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketscope.llm.blocks import stored
from basketscope.llm.bpe import Vocabulary
from basketscope.llm.encoders import free_encoders, in_slices, piece_encoder, piece_processor, read_file, tokenizer_encoder
from basketscope.llm.word_hashes import pieces, text_buffer

ALIGNED = (
    "id {id}, n_a long, n_b long, n_groups long, n_links long, groups string, linked_a array<int>, linked_b array<int>"
)

#: Bytes of text that are encoded and then aligned together, if they are of more than one text, and
#: distinct parts that each encoder keeps.  A task has two encoders, so these are small.
ENCODED_BYTES = 2 << 20
ALIGNED_BYTES = 1 << 18
KEPT_PARTS = 200_000

#: Links counted or looked up together.
RUN_LINKS = 1 << 18


@functools.lru_cache(maxsize=2)
def _byte_level_strings(spec: bytes) -> pa.Array:
    """The bytes of every id of a byte-level tokenizers file."""
    return Vocabulary(spec.decode()).strings


@functools.lru_cache(maxsize=2)
def _piece_strings(model: bytes) -> pa.Array:
    """The bytes of every id of a sentencepiece file: <0xHH> is a byte, U+2581 a space."""
    loaded = piece_processor(model)
    pieces = map(loaded.id_to_piece, range(len(loaded)))
    byte = re.compile("<0x([0-9A-F]{2})>")
    strings = [bytes.fromhex(m[1]) if (m := byte.fullmatch(x)) else x.replace("▁", " ").encode() for x in pieces]
    return pa.array(strings, pa.large_binary())


@functools.lru_cache(maxsize=4)
def _numbers(n: int) -> pa.Array:
    """Ids below ``n`` in decimal, followed by a comma, then by a bar, then by a semicolon, then by nothing."""
    return pa.array([f"{i}{mark}" for mark in [",", "|", ";", ""] for i in range(n)], pa.large_string())


def _spelled(lists: pa.ListArray, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the ids of all lists stand for, and where each list begins and ends in them."""
    data, ends = _joined(strings.take(lists.flatten()))
    return data, ends[lists.offsets.to_numpy()]


def _joined(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a large binary array without nulls, and its offsets."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _same(texts: pa.Array, lists: pa.ListArray, strings: pa.Array) -> np.ndarray:
    """Which texts their token lists give back byte for byte."""
    data, offsets = text_buffer(texts)
    own, bounds = _spelled(lists, strings)
    if np.array_equal(offsets, bounds) and np.array_equal(data, own):
        return np.ones(len(texts), bool)
    spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), bounds[:-1].tolist(), bounds[1:].tolist())
    return np.array([np.array_equal(data[a:b], own[c:d]) for a, b, c, d in spans], bool)


def _ends(lists: pa.ListArray, strings: pa.Array) -> pa.Table:
    """One row per token: its text's place, the byte of the text where it ends, and its own place."""
    ids, text = lists.flatten(), pc.list_parent_indices(lists)
    running = pc.cumulative_sum(pc.binary_length(strings).take(ids))
    before = np.concatenate([[0], running.to_numpy()])[lists.offsets.to_numpy()[:-1]]
    ends = pc.subtract(running, pa.array(before).take(text))
    return pa.table({"text": text, "end": ends, "at": pa.array(np.arange(len(ids), dtype=np.int32))})


def _repacked(lists: pa.ListArray, kept: np.ndarray) -> pa.ListArray:
    """``lists`` with offsets from 0 on, and empty where not ``kept``."""
    if not kept.all():
        lists = pc.if_else(pa.array(kept), lists, pa.scalar([], lists.type))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lists.value_lengths())), pa.int32()), lists.flatten())


def align(texts: pa.Array, spec: bytes, model: bytes) -> Iterator[dict[str, pa.Array]]:
    """The columns of ALIGNED after the id, for runs of ``texts`` in order.

    Tokens take many times the memory of their text, so they are aligned in runs of ALIGNED_BYTES.
    """
    texts = pc.if_else(pc.equal(pc.fill_null(texts, ""), ""), "", pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""))
    a, b = tokenizer_encoder(spec, True, KEPT_PARTS)(texts), piece_encoder(model, KEPT_PARTS)(texts)
    for first, last in pieces(text_buffer(texts)[1], ALIGNED_BYTES):
        yield _aligned(*(x.slice(first, last - first) for x in (texts, a, b)), _byte_level_strings(spec), _piece_strings(model))


def _aligned(texts: pa.Array, a: pa.ListArray, b: pa.ListArray, strings_a: pa.Array, strings_b: pa.Array) -> dict[str, pa.Array]:
    """The columns for texts with their token lists ``a`` and ``b``, whose ids stand for ``strings_a`` and ``strings_b``."""
    all_ = np.ones(len(texts), bool)
    a, b = _repacked(a, all_), _repacked(b, all_)
    whole = _same(texts, a, strings_a) & _same(texts, b, strings_b)
    a, b = _repacked(a, whole), _repacked(b, whole)

    keys = ["text", "end"]
    met = _ends(a, strings_a).join(_ends(b, strings_b), keys, join_type="inner", right_suffix="_b", use_threads=False)
    order = np.argsort(met["at"].to_numpy())
    last_a, last_b = met["at"].to_numpy()[order], met["at_b"].to_numpy()[order]
    ids_a, ids_b = a.flatten().to_numpy(), b.flatten().to_numpy()

    # Tokens of both in the order of the groups, each with the mark that follows it.
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    place_a = np.arange(len(ids_a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)
    place_b = np.arange(len(ids_b)) + np.repeat(np.cumsum(sizes_a), sizes_b)
    n = max(len(strings_a), len(strings_b))
    marks_a, marks_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    marks_a[last_a], marks_b[last_b] = n, 2 * n
    bounds = a.offsets.to_numpy().astype(np.int64) + b.offsets.to_numpy()
    marks_b[b.offsets.to_numpy()[1:][np.diff(b.offsets.to_numpy()) > 0] - 1] = 3 * n
    numbers = np.empty(len(ids_a) + len(ids_b), np.int64)
    numbers[place_a], numbers[place_b] = ids_a + marks_a, ids_b + marks_b
    data, offsets = _joined(_numbers(n).take(pa.array(numbers)))
    groups = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets[bounds]), pa.py_buffer(data)])

    links = np.searchsorted(last_a, a.offsets.to_numpy()).astype(np.int32)
    per_text = pa.array(np.diff(links).astype(np.int64))
    return {
        "n_a": a.value_lengths().cast(pa.int64()),
        "n_b": b.value_lengths().cast(pa.int64()),
        "n_groups": per_text,
        "n_links": per_text,
        "groups": groups.cast(pa.string()),
        "linked_a": pa.ListArray.from_arrays(pa.array(links), pa.array(ids_a[last_a])),
        "linked_b": pa.ListArray.from_arrays(pa.array(links), pa.array(ids_b[last_b])),
    }


def aligned_documents(docs: DataFrame, spec: bytes, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with its groups and links (ALIGNED).

    ``groups`` lists the ids of each group in order, as in ``a1,a2|b1;a3|b2,b3``.  ``linked_a`` and
    ``linked_b`` hold the ids of the tokens that end together.  ``spec`` is the content of the byte-level
    tokenizers file, ``model`` that of the sentencepiece file.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())  # gives freed memory back sooner
        for batch in batches:
            for part in in_slices(batch, "text", ENCODED_BYTES):
                first = 0
                for columns in align(part.column("text"), spec, model):
                    ids = part.column("id").slice(first, len(columns["n_a"]))
                    first += len(ids)
                    yield pa.RecordBatch.from_arrays([ids, *columns.values()], ["id", *columns])

    return rows.mapInArrow(run, ALIGNED.format(id=rows.schema["id"].dataType.simpleString()))


def _in_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs of at most RUN_LINKS links, or of one row with more."""
    sizes = batch.column("linked_a").value_lengths().to_numpy()
    for first, last in pieces(np.append(0, np.cumsum(sizes, dtype=np.int64)), RUN_LINKS):
        yield batch.slice(first, last - first)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(``a``, ``b``, ``n``): how many links of all ``aligned`` rows hold each pair of ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for batch in itertools.chain.from_iterable(map(_in_runs, batches)):
            links = pa.table({"a": batch.column("linked_a").flatten(), "b": batch.column("linked_b").flatten()})
            found = links.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            yield from found.select(["a", "b", "count_all"]).rename_columns(["a", "b", "n"]).to_batches()

    return aligned.select("linked_a", "linked_b").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def with_link_counts(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """``aligned`` (its id and numbers) with ``count_sum``, the counts of a row's links, and ``n_best``.

    ``n_best`` counts the links whose pair is the most frequent one of its b id, ties included.
    """
    table = pairs.toArrow()  # bounded by the vocabularies
    b, n = table["b"].to_numpy(), table["n"].to_numpy()
    most = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(most, b, n)
    keys = table["a"].to_numpy().astype(np.int64) << 32 | b
    order = np.argsort(keys)
    known = aligned.sparkSession.sparkContext.broadcast((keys[order], n[order], (n == most[b])[order]))
    own = [c for c in aligned.columns if c not in ("linked_a", "linked_b")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        keys, counts, best = known.value
        for batch in itertools.chain.from_iterable(map(_in_runs, batches)):
            a, b = batch.column("linked_a"), batch.column("linked_b").flatten().to_numpy()
            links, place = np.unique(a.flatten().to_numpy().astype(np.int64) << 32 | b, return_inverse=True)
            at = np.searchsorted(keys, links)[place]
            bounds = np.append(0, np.cumsum(a.value_lengths().to_numpy()))
            sums = [np.append(0, np.cumsum(x[at], dtype=np.int64)) for x in (best, counts)]
            new = [pa.array(x[bounds[1:]] - x[bounds[:-1]]) for x in sums]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), *new], [*own, "n_best", "count_sum"])

    return aligned.mapInArrow(run, aligned.select(own).schema.add("n_best", "long").add("count_sum", "long"))


def document_alignments(
    spark: SparkSession, tables: str, spec: str = "byte_bpe_50k.json", model: str = "piece_bpe_32k.model"
) -> DataFrame:
    """How the tokens of two tokenizers align on every row of ``documents``, with a digest of the groups.

    ``spec`` and ``model`` are files in the folder that TOKENIZER_DIR names, or whole paths.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    found = aligned_documents(docs, read_file(spec), read_file(model))
    found = stored(found.select("id", *numbers, digest, "linked_a", "linked_b"), "aligned")
    return with_link_counts(found, pair_counts(found)).select(
        F.col("id").alias("doc_id"), *numbers, "n_best", "count_sum", "groups_sha256"
    )
