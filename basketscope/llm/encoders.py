"""Token ids of whole batches of texts, by the tokenizers and sentencepiece libraries.

Neither library ever joins a space with a visible character before it, and the split patterns of
the tokenizers files also end a word at a punctuation mark.  So texts are cut there, each distinct
part is encoded once, and the ids are those of the whole texts.
"""

from __future__ import annotations

import functools
import itertools
import os
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketscope.llm.word_hashes import pieces, text_buffer

_WORD = np.isin(np.arange(256), [*map(ord, string.ascii_letters + string.digits)])

#: Encodes a list of texts to lists of ids.
Encode = Callable[[list[str]], list[list[int]]]

#: Distinct parts whose ids a worker keeps between batches; beyond that it starts anew.
KEPT_PARTS = 1_000_000

#: Bytes of text encoded together.
SLICE_BYTES = 8 << 20


class Encoder:
    """Encodes Arrow arrays of texts; the ids of parts seen before are looked up."""

    def __init__(self, encode: Encode, marks: str = "", kept_parts: int = KEPT_PARTS):
        self._encode, self._kept_parts = encode, kept_parts
        self._marks = np.isin(np.arange(256), [*map(ord, marks)])
        self._forget()

    def _forget(self) -> None:
        self._parts, self._ids = pa.array([], pa.large_string()), pa.array([], pa.list_(pa.int32()))

    def _ids_of(self, parts: pa.Array) -> pa.ListArray:
        """The ids of distinct parts."""
        if len(self._parts) > self._kept_parts:
            self._forget()
        at = pc.index_in(parts, value_set=self._parts).fill_null(-1).to_numpy().copy()
        new = at < 0
        added = parts.filter(pa.array(new))
        lists = self._encode(added.to_pylist())
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter(itertools.chain.from_iterable(lists), np.int32, sizes.sum())
        at[new] = len(self._parts) + np.arange(len(added))
        self._parts = pa.concat_arrays([self._parts, added])
        self._ids = pa.concat_arrays([self._ids, pa.ListArray.from_arrays(_offsets(sizes), pa.array(ids))])
        return self._ids.take(pa.array(at))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of every text; null and empty texts have none."""
        parts, counts = _parts(texts, self._marks)
        coded = parts.dictionary_encode()
        of_part = self._ids_of(coded.dictionary).take(coded.indices)
        return pa.ListArray.from_arrays(of_part.offsets.take(_offsets(counts)), of_part.flatten())


def read_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names, or of the path given."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), name), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def tokenizer_encoder(spec: bytes, special_is_text: bool = False, kept_parts: int = KEPT_PARTS) -> Encoder:
    """Encoder of a tokenizers file; with ``special_is_text``, special tokens in texts are plain text."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = Tokenizer.from_str(spec.decode())
    loaded.no_truncation()
    loaded.no_padding()
    loaded.encode_special_tokens = special_is_text
    special = "" if special_is_text else "".join(x.content for x in loaded.get_added_tokens_decoder().values())
    marks = "".join(x for x in map(chr, range(128)) if not x.isalnum() and x not in special)
    return Encoder(lambda texts: [x.ids for x in loaded.encode_batch_fast(texts, add_special_tokens=False)], marks, kept_parts)


@functools.lru_cache(maxsize=2)
def piece_processor(model: bytes):
    """The sentencepiece model of a file."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


@functools.lru_cache(maxsize=2)
def piece_encoder(model: bytes, kept_parts: int = KEPT_PARTS) -> Encoder:
    """Encoder of a sentencepiece file for texts that begin with the space that the model would add."""
    loaded = piece_processor(model)
    space = [loaded.piece_to_id("▁")]

    def encode(texts: list[str]) -> list[list[int]]:
        found = loaded.encode([x[1:] for x in texts], num_threads=1)
        return [ids or space * len(text) for ids, text in zip(found, texts)]

    return Encoder(encode, kept_parts=kept_parts)


def _parts(texts: pa.Array, marks: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Parts of all texts in order, and the number of parts of each text.

    A text is cut before each space that follows a visible character, and before each of ``marks``
    that ends a word.  Characters outside ASCII that start like white space (first byte C2 or E1 to
    E3) count as white space, which only costs a cut.
    """
    data, offsets = text_buffer(texts)
    padded = np.concatenate([np.full(3, 32, np.uint8), data])
    last, second, third = padded[2:-1], padded[1:-2], padded[:-3]
    blank = (last <= 32) | ((last >= 128) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3))))
    starts = (data == 32) & ~blank
    accented = (second == 0xC3) & (last != 0x97) & (last != 0xB7)
    starts |= (_WORD[last] | accented) & marks[data]
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(starts)
    bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    parts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, bounds, pa.py_buffer(data)])
    return parts, np.diff(np.searchsorted(starts, offsets))


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())


def free_encoders() -> None:
    """Free the models and kept parts of this worker, which would live on into later stages."""
    for cached in (tokenizer_encoder, piece_encoder, piece_processor):
        cached.cache_clear()


def in_slices(batch: pa.RecordBatch, text_column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of at most ``most`` bytes of text, or of one longer text."""
    for first, last in pieces(text_buffer(batch.column(text_column))[1], most):
        yield batch.slice(first, last - first)
