"""Byte-level BPE encoding and decoding of whole texts with a published vocabulary.

Texts are cut into pieces by a regular expression inside the JVM.  Each
batch then encodes every distinct piece once: symbols form a doubly linked
list, a priority queue holds the possible merges by rank, and entries whose
symbols have changed meanwhile are skipped.  Decoding joins
the vocabulary's byte strings.

Token ids are stored as packed little-endian unsigned 32-bit integers, the
form in which training jobs memory-map them; ``unpack_ids`` turns them
into a numpy array.

Odd input: null and empty texts have no tokens and decode to empty text;
other columns are returned unchanged, except that columns named like the
results are replaced.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketscope.llm.word_hashes import pieces as grouped
from basketscope.llm.word_hashes import text_buffer

_BLANK = r"\p{IsWhite_Space}"
#: How this vocabulary's texts are split before merging: English contractions, then runs of
#: letters, digits or other characters with at most one space before them, then white space.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_BLANK}\p{{L}}\p{{N}}]+|{_BLANK}+(?![^{_BLANK}])|{_BLANK}+"
)

#: Documents encoded together, and bytes of distinct pieces whose symbols share one list.
BATCH_ROWS = 3000
PIECE_BYTES = 1 << 20


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Vocabulary:
    """Ids, byte strings and merges of a byte-level BPE tokenizer file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        ids, symbols = spec["model"]["vocab"], _byte_symbols()
        byte_of = {s: b for b, s in symbols.items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        strings = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for symbol, i in ids.items():
            strings[i] = bytes(byte_of[c] for c in symbol)
        for content, i in self.special.items():
            strings[i] = content.encode()
        self.strings = pa.array(strings, pa.large_binary())
        self.byte_ids = np.array([ids[symbols[b]] for b in range(256)], np.int64)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self._keys, self._ranks = np.unique(keys, return_index=True)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids, -1 where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], -1)

    def encode_pieces(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that lie one after another in ``data``, and the number of ids of each.

        All pieces are encoded together.  Their symbols form one doubly linked list that is cut
        between pieces.  The queue is sorted by piece, rank and place; each round takes every
        piece's lowest rank, leftmost pairs first where they overlap.  A merge only makes pairs of
        higher rank, so this is the order in which one piece alone would merge.  An entry whose
        pair has changed since it was queued is skipped.
        """
        n = len(data)
        ids = self.byte_ids[data]
        piece = np.repeat(np.arange(len(sizes)), sizes)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        ends = np.cumsum(sizes)
        after[ends - 1] = -1
        before[ends - sizes] = -1
        rank = np.full(n, -1)
        inner = np.flatnonzero(after >= 0)
        rank[inner] = self.rank(ids[inner], ids[inner + 1])
        place_bits = n.bit_length()
        rank_bits = len(self.merged).bit_length()

        def entries(at):
            at = at[rank[at] >= 0]
            return np.unique((piece[at] << rank_bits | rank[at]) << place_bits | at)

        queue = entries(inner)
        while len(queue):
            keys = queue >> place_bits
            first = np.ones(len(queue), bool)
            first[1:] = (keys[1:] >> rank_bits) != (keys[:-1] >> rank_bits)
            best = keys == keys[first][np.cumsum(first) - 1]
            i, r = queue[best] & ((1 << place_bits) - 1), keys[best] & ((1 << rank_bits) - 1)
            queue = queue[~best]
            fresh = rank[i] == r
            i, r = i[fresh], r[fresh]
            apart = np.ones(len(i), bool)
            apart[1:] = after[i[:-1]] != i[1:]
            at = np.arange(len(i))
            whole = (at - np.maximum.accumulate(np.where(apart, at, 0))) % 2 == 0
            i, r = i[whole], r[whole]
            j = after[i]
            k = after[j]
            ids[i], ids[j], rank[i], rank[j], after[i] = self.merged[r], -1, -1, -1, k
            before[k[k >= 0]] = i[k >= 0]
            right, left = i[k >= 0], i[before[i] >= 0]
            rank[right] = self.rank(ids[right], ids[after[right]])
            rank[before[left]] = self.rank(ids[before[left]], ids[left])
            queue = np.concatenate([queue, entries(np.concatenate([right, before[left]]))])
            queue.sort(kind="stable")
        left = ids >= 0
        return ids[left], np.bincount(piece[left], minlength=len(sizes))


def unpack_ids(packed: bytes) -> np.ndarray:
    """Token ids from their packed form."""
    return np.frombuffer(packed, "<u4")


def _split(text: Column, special: list[str]) -> Column:
    """Pieces of a text in order; special tokens are pieces of their own."""
    plain = F.regexp_extract_all(text, F.lit(PIECES), F.lit(0))
    if not special:
        return plain
    names = "|".join("\\Q" + s + "\\E" for s in special)
    parts = F.split(text, f"(?={names})|(?<={names})")
    within = F.transform(
        parts, lambda x: F.when(x.isin(special), F.array(x)).otherwise(F.regexp_extract_all(x, F.lit(PIECES), F.lit(0)))
    )
    return F.when(text.rlike(names), F.flatten(within)).otherwise(plain)


def _flat(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs values[start : start + size] one after another."""
    ends = np.cumsum(sizes)
    shift = np.repeat(starts - (ends - sizes), sizes)
    return values[np.arange(len(shift)) + shift]


def _vocabulary(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Vocabulary(file.read())


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)])


def _decoded(vocabulary: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts of runs of ids; bytes that are not UTF-8 become replacement characters."""
    strings = vocabulary.strings.take(pa.array(ids.astype(np.int64)))
    buffers = strings.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if len(ids) else np.empty(0, np.uint8)
    texts = _binary(data, offsets[bounds])
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.large_string())


def _put(batch: pa.RecordBatch, new: dict[str, pa.Array], drop: str) -> pa.RecordBatch:
    kept = [c for c in batch.schema.names if c != drop and c not in new]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new.values()], [*kept, *new])


def _ship(spark: SparkSession, path: str) -> str:
    """Hand the vocabulary file to every executor; its name there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def _encode_distinct(vocabulary: Vocabulary, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct pieces one after another, and the number of ids of each."""
    data, offsets = text_buffer(pieces)
    ids, sizes = [np.empty(0, np.int64)], []
    for first, last in grouped(offsets, PIECE_BYTES):
        found = vocabulary.encode_pieces(data[offsets[first] : offsets[last]], np.diff(offsets[first : last + 1]))
        ids.append(found[0])
        sizes.append(found[1])
    ids, sizes = np.concatenate(ids), np.concatenate([np.empty(0, np.int64), *sizes])
    for content, i in vocabulary.special.items():
        at = pc.index(pieces, content).as_py()
        if at >= 0:
            start = int(sizes[:at].sum())
            ids = np.concatenate([ids[:start], [i], ids[start + sizes[at] :]])
            sizes[at] = 1
    return ids, sizes


def encode(docs: DataFrame, vocabulary_path: str, text_column: str = "text", decode_again: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``; with ``decode_again`` also ``decoded``, the text that these ids give."""
    name = _ship(docs.sparkSession, vocabulary_path)
    with open(vocabulary_path, encoding="utf-8") as file:
        special = [x["content"] for x in json.load(file)["added_tokens"]]
    text = F.coalesce(docs[text_column], F.lit(""))
    results = [("token_ids", T.BinaryType())] + [("decoded", T.StringType())] * decode_again
    own = [f for f in docs.schema.fields if f.name not in dict(results) and f.name != "_pieces"]
    pieces = docs.select(*[docs[f.name] for f in own], _split(text, special).alias("_pieces"))

    def encoded(vocabulary: Vocabulary, batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("_pieces")
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        found = lists.flatten().dictionary_encode()
        ids, sizes = _encode_distinct(vocabulary, found.dictionary)
        order = found.indices.to_numpy()
        flat = _flat(ids.astype("<u4"), (np.cumsum(sizes) - sizes)[order], sizes[order])
        bounds = np.concatenate([[0], np.cumsum(sizes[order])])[bounds]
        new = {"token_ids": _binary(flat, 4 * bounds).cast(pa.binary())}
        if decode_again:
            new["decoded"] = _decoded(vocabulary, flat, bounds).cast(pa.string())
        return _put(batch, new, "_pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                yield encoded(vocabulary, batch.slice(start, BATCH_ROWS))

    return pieces.mapInArrow(run, T.StructType([*own, *(T.StructField(n, t) for n, t in results)]))


def decode(encoded: DataFrame, vocabulary_path: str, ids_column: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its packed token ids; null ids give empty text."""
    name = _ship(encoded.sparkSession, vocabulary_path)
    own = [f for f in encoded.schema.fields if f.name != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            packed = batch.column(ids_column).fill_null(b"")
            sizes = np.array([len(x) // 4 for x in packed.to_pylist()], np.int64)
            ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
            texts = _decoded(vocabulary, ids, np.concatenate([[0], np.cumsum(sizes)]))
            yield _put(batch, {"decoded": texts.cast(pa.string())}, "decoded")

    return encoded.mapInArrow(run, T.StructType([*own, T.StructField("decoded", T.StringType())]))


def token_digests(spark: SparkSession, tables: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every row of ``documents``.

    The vocabulary file defaults to ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    path = vocabulary_path or default_vocabulary()
    return encode(docs, path, decode_again=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
