"""Token alignment, token files and target resampling against plain Python on rows made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basketscope.llm import encoders, feature_buckets, target_resampling, token_alignment, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Random mixes of letters, marks, spaces of all kinds and special tokens, and odd texts."""
    rng = random.Random(11)
    letters = list(" \n\t\r aabcDé'sS 12½ ̀́  　 ▁ΣσA日本語\u0085\x1c\x7f😀.,!?ß​ﬁÅ\x00")
    letters += ["<|endoftext|>", "<s>", " ", "foo", "  ", "'ll", " the", " and"]
    mixed = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    return [*mixed, None, "", " ", "\n", "plain words, twice", "plain words, twice", "x" * 3000, "some words " * 4000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, start int").repartition(5)


def test_batches_encode_like_single_texts(texts):
    plain = [" " + (t or "") for t in texts]
    for name, special_is_text in (("byte_bpe_50k.json", True), ("byte_bpe_50k.json", False), ("word_bpe_49k.json", False)):
        known = Tokenizer.from_file(os.path.join(FOLDER, name))
        known.encode_special_tokens = special_is_text
        encode = encoders.tokenizer_encoder(encoders.read_file(name), special_is_text)
        want = [known.encode(t, add_special_tokens=False).ids for t in plain]
        assert encode(pa.array(plain)).to_pylist() == want
        assert encode(pa.array(plain[::-1])).to_pylist() == want[::-1]


def aligned(texts):
    """What the alignment of each text is, token by token."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    strings = token_alignment._byte_level_strings(encoders.read_file("byte_bpe_50k.json")).to_pylist()

    def piece(i):
        code = re.fullmatch("<0x(..)>", second.id_to_piece(i))
        return bytes.fromhex(code[1]) if code else second.id_to_piece(i).replace("▁", " ").encode()

    found, links = [], []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if text and not b"".join(map(piece, b)) == (" " + text).encode() == b"".join(strings[i] for i in a):
            a, b = [], []
        groups, own, left, right, i = [], [], [], [], 0
        size_a = size_b = 0
        for x in a:
            left.append(x)
            size_a += len(strings[x])
            while size_b < size_a:
                right.append(b[i])
                size_b += len(piece(b[i]))
                i += 1
            if size_a == size_b:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                own.append((x, b[i - 1]))
                left, right = [], []
        found.append((len(a), len(b), len(groups), ";".join(groups)))
        links.append(own)
    counts = collections.Counter(x for own in links for x in own)
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(*f[:3], len(own), f[3], sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own)) for f, own in zip(found, links)]


def test_alignment_matches_token_by_token(docs, texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "ALIGNED_BYTES", 3000)
    files = (encoders.read_file(x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = token_alignment.aligned_documents(docs, *files).cache()
    pairs = token_alignment.pair_counts(found)
    rows = token_alignment.with_link_counts(found, pairs).orderBy("id").collect()
    want = aligned(texts)
    assert [tuple(r)[1:] for r in rows] == want
    assert 0 < sum(x[0] == 0 for x in want) < len(want) / 2


def test_alignment_worked_by_hand():
    # "▁" in a text stands for itself, which the second tokenizer cannot give back.
    files = [encoders.read_file(x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    (found,) = token_alignment.align(pa.array(["a", "a▁", None]), *files)
    first, second = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), encoders.piece_processor(files[1])
    assert found["groups"].to_pylist() == [f"{first.token_to_id('Ġa')}|{second.piece_to_id('▁a')}", "", ""]
    assert found["n_links"].to_pylist() == [1, 0, 0]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_give_back_every_document(spark, docs, texts, scratch, vocabulary):
    known = Tokenizer.from_file(os.path.join(FOLDER, vocabulary))
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((i, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    files = token_files.write_tokens(docs, f"{scratch}/tokens", encoders.read_file(vocabulary), end_id=1)
    assert files.agg({"n_documents": "sum", "n_tokens": "sum"}).first()[:] == (len(texts), start)
    assert [tuple(r) for r in token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("id").collect()] == want
    some = token_files.read_tokens(spark, f"{scratch}/tokens", [407, 3, 9999, 4]).orderBy("id").collect()
    assert [tuple(r) for r in some] == [want[i] for i in (3, 4, 407)]


def test_a_changed_dictionary_is_noticed(spark, scratch):
    rng = random.Random(3)
    many = [(i, " ".join(rng.choice(["red", "green", "blue", "owl", "fox"]) for _ in range(80))) for i in range(300)]
    frame = spark.createDataFrame(many, "doc_id long, text string")
    token_files.write_tokens(frame, f"{scratch}/tokens", encoders.read_file("word_bpe_49k.json"), end_id=1)
    (name,) = [x for x in os.listdir(f"{scratch}/tokens") if x.endswith(".dictionary")]
    with open(f"{scratch}/tokens/{name}", "r+b") as file:
        assert len(file.read()) > 1000
        file.seek(500)
        file.write(b"changed")
    with pytest.raises(Exception, match="dictionary has changed"):
        token_files.read_tokens(spark, f"{scratch}/tokens").collect()


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_checksums_of_features(texts, longest):
    texts = [*texts, "x" * 64, "x" * 65, "é" * 777 + " a", "ab" * 64 + ", " + "cd" * 96, "w" * 100_000]
    found, text, counts = feature_buckets.word_features(pa.array(texts), longest)
    own = [words(t) for t in texts]
    want = [(i, zlib.crc32(" ".join(w[j : j + n]).encode())) for i, w in enumerate(own) for n in range(1, longest + 1) for j in range(len(w) - n + 1)]
    assert sorted(zip(text.tolist(), found.tolist())) == sorted(want)
    assert counts.tolist() == [len(w) for w in own]


def test_draw_matches_plain_python(spark, docs, texts):
    target = ["plain words and the like", "Foo FOO and the words", None]
    corpus = [[zlib.crc32(w.encode()) % 500 for w in words(t)] for t in texts]
    s, t = (collections.Counter(b for x in rows for b in x) for rows in (corpus, [[zlib.crc32(w.encode()) % 500 for w in words(x)] for x in target]))
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 500) / ((s[b] + 1) * (t_all + 500)))) for b in range(500)]
    want = {}
    for i, own in enumerate(corpus):
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        want[i] = [len(own), len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((-x[3], i) for i, x in want.items() if x[0] >= 5)
    for rank, (_, i) in enumerate(fit[: 30 * len(fit) // 100], 1):
        want[i][4] = rank
    frame = spark.createDataFrame([(x,) for x in target], "text string")
    found = target_resampling.resample(docs, frame, share=30, buckets=500, least_words=5, seed="7").collect()
    assert {r.id: list(r)[1:] for r in found} == want and len(found) == len(texts)


def test_null_and_repeated_ids(spark, scratch):
    rows = [(None, "a b c"), (None, "d"), (2, "e f"), (2, "e f"), (1, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    target = frame.select("text")
    drawn = target_resampling.resample(frame, target, share=100, least_words=1).collect()
    assert sorted(r["rank"] or 0 for r in drawn) == [0, 1, 2, 3, 4]
    token_files.write_tokens(frame, f"{scratch}/tokens", encoders.read_file("word_bpe_49k.json"), end_id=1)
    found = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [(r.id, r.n_tokens) for r in found] in ([(None, 4), (None, 2), (1, 1), (2, 3), (2, 3)], [(None, 2), (None, 4), (1, 1), (2, 3), (2, 3)])


def test_empty_tables(spark, docs, scratch):
    none = docs.filter("doc_id < 0")
    spec, model = (encoders.read_file(x) for x in ("word_bpe_49k.json", "piece_bpe_32k.model"))
    token_files.write_tokens(none, f"{scratch}/tokens", spec, end_id=1)
    assert token_files.read_tokens(spark, f"{scratch}/tokens").count() == 0
    assert target_resampling.resample(none, none).count() == 0
    found = token_alignment.aligned_documents(none, encoders.read_file("byte_bpe_50k.json"), model)
    assert token_alignment.with_link_counts(found, token_alignment.pair_counts(found)).count() == 0
