"""Token ids of documents in binary files, from which single documents can be read.

Each file holds the documents of a range of ids in rising order.  A document is a zstandard frame of
its own: its ids as little-endian integers, two bytes each if the vocabulary allows.  All frames share
a dictionary trained on serialized ids, so that short documents shrink too.  After the frames come an
Arrow table with the id, first byte and number of tokens of every document, the place where this
table begins (8 bytes), and MAGIC.  The table's metadata name the dictionary by its SHA-256 and give
the type of the ids.

A folder holds the dictionary, the files, and ``files.parquet`` with one row per file.  A task that
runs again writes a file with a new name, and only the one that counts is listed.

The folder must be on storage that Arrow can write to (a shared file system, hdfs://, s3://, gs://).

Odd input: null and empty texts have the end id alone; rows with null ids come first; repeated ids and
rows are documents of their own; texts of any length are encoded whole, each in the memory of one
task; an empty table gives no file and an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from basketscope.llm.encoders import in_slices, read_file, tokenizer_encoder
from basketscope.sources.workspace import new_work_dir

MAGIC = b"TOKENIDS"

#: Documents, and most characters of each, whose ids train the dictionary, and its size.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARACTERS = 8000
DICTIONARY_BYTES = 1 << 15

#: Bytes of frames read from a file at once, if they hold more than one document.
READ_BYTES = 4 << 20


def _storage(place: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a path or address, and the path there."""
    if ":" not in place.split("/")[0]:
        return pafs.LocalFileSystem(), os.path.abspath(place)
    scheme, path = place.split(":", 1)
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + path.lstrip("/")
    return pafs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _write(place: str, data: bytes) -> None:
    storage, path = _storage(place)
    storage.create_dir(os.path.dirname(path), recursive=True)
    with storage.open_output_stream(path) as out:
        out.write(data)


def _read(place: str) -> bytes:
    storage, path = _storage(place)
    with storage.open_input_stream(path) as file:
        return file.read()


def _dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for ids like ``samples``; empty if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _serialized(lists: pa.ListArray, end_id: int, dtype: str) -> Iterator[bytes]:
    offsets, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype(dtype)
    end = np.array([end_id], dtype).tobytes()
    for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield ids[first:last].tobytes() + end


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: bytes, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Write the ids of all ``docs``, each followed by ``end_id``, to the new ``folder``; its list of files.

    ``vocabulary`` is the content of a tokenizers file.
    """
    from tokenizers import Tokenizer

    largest = max([end_id, *Tokenizer.from_str(vocabulary.decode()).get_vocab(with_added_tokens=True).values()])
    dtype = "<u2" if largest < 1 << 16 else "<u4"
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))

    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    sample = rows.select("text").sample(share, seed=7).filter(F.length("text") <= SAMPLE_CHARACTERS)
    texts = sample.limit(2 * SAMPLE_DOCUMENTS).toArrow()["text"].combine_chunks()
    dictionary = _dictionary(list(_serialized(tokenizer_encoder(vocabulary)(texts), end_id, dtype)))
    name = hashlib.sha256(dictionary).hexdigest()
    _write(f"{folder}/{name}.dictionary", dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer_encoder(vocabulary)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=shared, write_content_size=True)
        batch = next(batches, None)
        while batch is not None and not len(batch):
            batch = next(batches, None)
        if batch is None:
            return
        place = f"{folder}/{uuid.uuid4().hex}.ids"
        storage, path = _storage(place)
        storage.create_dir(os.path.dirname(path), recursive=True)
        ids, starts, counts, at = [], [], [], 0
        with storage.open_output_stream(path) as out:
            while batch is not None:
                for part in in_slices(batch, "text"):
                    lists = encode(part.column("text"))
                    frames = [compressor.compress(x) for x in _serialized(lists, end_id, dtype)]
                    out.write(b"".join(frames))
                    sizes = np.fromiter(map(len, frames), np.int64, len(frames))
                    ids.append(part.column("id"))
                    starts.append(at + np.cumsum(sizes) - sizes)
                    counts.append(np.diff(lists.offsets.to_numpy()) + 1)
                    at += int(sizes.sum())
                batch = next(batches, None)
            columns = [pa.concat_arrays(ids), pa.array(np.concatenate(starts)), pa.array(np.concatenate(counts), pa.int64())]
            index = pa.table(columns, ["id", "first_byte", "n_tokens"])
            with pa.ipc.new_stream(out, index.schema.with_metadata({"dictionary": name, "type": dtype})) as writer:
                writer.write_table(index)
            out.write(at.to_bytes(8, "little") + MAGIC)
        known = index["id"].drop_null()
        ends = [known[0], known[-1]] if len(known) else [pa.scalar(None, known.type)] * 2
        values = [TaskContext.get().partitionId(), place, len(index), pc.sum(index["n_tokens"]).as_py()]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([x]) for x in values), *(pa.array([x.as_py()], known.type) for x in ends)],
            ["part", "file", "n_documents", "n_tokens", "first_id", "last_id"],
        )

    id_type = rows.schema["id"].dataType
    listed = T.StructType.fromDDL("part long, file string, n_documents long, n_tokens long")
    listed = listed.add("first_id", id_type).add("last_id", id_type)
    order = ["id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, listed).write.parquet(f"{folder}/files.parquet")
    return docs.sparkSession.read.parquet(f"{folder}/files.parquet")


def _documents(file, start: int, wanted: pa.Array | None, folder: str) -> Iterator[pa.RecordBatch]:
    """The documents of an open file, or those whose id is ``wanted``; ``start`` counts the ids before the file."""
    size = file.size()
    end = file.read_at(16, size - 16)
    if end[8:] != MAGIC:
        raise ValueError("not a file of token ids")
    at = int.from_bytes(end[:8], "little")
    index = pa.ipc.open_stream(file.read_at(size - 16 - at, at)).read_all().combine_chunks()
    about = index.schema.metadata
    name = about[b"dictionary"].decode()
    dictionary = _read(f"{folder}/{name}.dictionary")
    if hashlib.sha256(dictionary).hexdigest() != name:
        raise ValueError("the dictionary has changed since the file was written")
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    counts = index["n_tokens"].to_numpy()
    bounds = np.append(index["first_byte"].to_numpy(), at)
    starts = start + np.cumsum(counts) - counts
    chosen = np.arange(len(index)) if wanted is None else np.flatnonzero(pc.is_in(index["id"], value_set=wanted).to_numpy())
    while len(chosen):
        # Neighbours are read together, up to READ_BYTES.
        near = (chosen - chosen[0] == np.arange(len(chosen))) & (bounds[chosen + 1] - bounds[chosen[0]] <= READ_BYTES)
        rows, chosen = np.split(chosen, [max(1, len(near) if near.all() else int(near.argmin()))])
        base = int(bounds[rows[0]])
        data = memoryview(file.read_at(int(bounds[rows[-1] + 1]) - base, base))
        frames = (data[a:b] for a, b in zip((bounds[rows] - base).tolist(), (bounds[rows + 1] - base).tolist()))
        ids = [np.frombuffer(unpack.decompress(x), about[b"type"].decode()).astype("<u4").tobytes() for x in frames]
        yield pa.RecordBatch.from_arrays(
            [index["id"].combine_chunks().take(pa.array(rows)), pa.array(starts[rows]), pa.array(counts[rows]), pa.array(ids, pa.binary())],
            ["id", "start", "n_tokens", "token_ids"],
        )


def read_tokens(spark: SparkSession, folder: str, ids: list | None = None) -> DataFrame:
    """(``id``, ``start``, ``n_tokens``, ``token_ids``) of all documents in ``folder``, or of those named by ``ids``.

    ``start`` counts the token ids of all documents before it.  ``token_ids`` are packed little-endian
    unsigned 32-bit integers.  With ``ids``, only the files that can hold them are opened, and of these
    only the index and the frames asked for are read.
    """
    files = spark.read.parquet(f"{folder}/files.parquet")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("*", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    wanted = None
    if ids is not None:
        wanted = pa.array(ids)
        files = files.filter(F.exists(F.array(*map(F.lit, ids)), lambda x: x.between(F.col("first_id"), F.col("last_id"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                storage, path = _storage(row["file"])
                with storage.open_input_file(path) as file:
                    yield from _documents(file, row["start"], wanted, folder)

    found = T.StructType().add("id", files.schema["first_id"].dataType)
    found = found.add("start", "long").add("n_tokens", "long").add("token_ids", "binary")
    files = files.select("part", "file", "start")
    return files.repartitionByRange(max(1, files.count()), "part").mapInArrow(read, found)


def document_token_files(spark: SparkSession, tables: str, vocabulary: str = "word_bpe_49k.json", end_id: int = 1) -> DataFrame:
    """Write the token ids of every row of ``documents``, and describe each document as the files give it back.

    ``vocabulary`` is a file in the folder that TOKENIZER_DIR names, or a whole path.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_work_dir(spark, "token-files")
    write_tokens(docs, folder, read_file(vocabulary), end_id)
    return read_tokens(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
