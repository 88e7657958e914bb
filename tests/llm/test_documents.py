"""Text operators against plain Python on small tables made up for the tests, odd rows included."""

import collections
import math
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from basketscope.llm import bpe, language_id, language_model, packing, quality_rules, quality_votes, shingle_join

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n, letters="aeioustnrl"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Plain texts, copies, near copies, repeated rows and ids, nulls, blanks and one long text."""
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(60)]
    texts += texts[:4] + [t + " end" for t in texts[4:12]] + ["one two three " * 40, "A!! B!! " * 50, "x" * 5000, prose(rng, 9000)]
    texts += [None, "", " \n\t ", "the\nsame line here\nthe\n\nthe", "日本語 é <|endoftext|> ½  \n"]
    made = list(enumerate(texts, 1))
    return made + made[:2] + [(3, "another text under a repeated id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, words string, line int")


def test_rule_measures(docs, rows):
    def want(i, text):
        words, seen, repeats = WORDS.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORDS.search(line):
                repeats += line in seen
                seen.add(line)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {k for j, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in (j, j + 1, j + 2)}
        symbols = sum(c in quality_rules.SYMBOLS for c in text or "")
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        return i, len(words), sum(map(len, words)), symbols, repeats, len(inside), failed

    found = quality_rules.rule_verdicts(docs).collect()
    assert sorted(tuple(r)[:7] for r in found) == sorted(want(*r) for r in rows)
    assert not any(r.kept and r.base_failed for r in found)
    assert quality_rules.passing_documents(docs).count() == sum(r.kept for r in found) > 0


def test_rules_reject_shouting_and_symbols(spark):
    text = prose(random.Random(1), 80)
    bad = [text.upper(), text.replace(" ", "!! "), text.replace(" ", " | ")]
    frame = spark.createDataFrame(list(enumerate([text, *bad])), "doc_id long, text string")
    assert [r.doc_id for r in quality_rules.rule_verdicts(frame).collect() if r.kept] == [0]


def test_bpe_matches_the_tokenizers_library(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    encoded = bpe.encode(docs, path)
    found = bpe.decode(encoded, path).collect()
    want = sorted((i, known.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in rows)
    assert sorted((r.doc_id, bpe.unpack_ids(r.token_ids).tolist(), r.decoded) for r in found) == want


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingles(text):
        words = WORDS.findall(text or "")
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in rows]
    links = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    classes = [i for i, _ in rows]
    for _ in rows:
        classes = [min([classes[i], *(classes[j] for j in links[i])]) for i in range(len(rows))]
    want = sorted((i, c, len(x)) for (i, _), c, x in zip(rows, classes, links))
    assert sorted(tuple(r)[:3] for r in shingle_join.near_duplicates(docs).collect()) == want


def test_blocks_find_the_same_links(docs, monkeypatch):
    whole = sorted(map(tuple, shingle_join.near_duplicates(docs).collect()))
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 2)
    assert sorted(map(tuple, shingle_join.near_duplicates(docs).collect())) == whole


def test_null_and_repeated_ids_keep_their_texts(spark):
    from pyspark.sql import functions as F

    rng = random.Random(6)
    a, b, c, d, e = (prose(rng, 40) for _ in range(5))
    made = [(None, a), (None, b), (7, c), (7, d), (7, d), (9, c), (None, c + " end"), (8, e), (3, e), (None, None), (5, "")]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    want = [(None, a), (None, b), (7, c), (7, d), (3, e), (None, None), (5, "")]
    found = [tuple(r) for r in shingle_join.distinct_documents(frame).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    scores = language_model.score(frame, F.col("doc_id") > 3).collect()
    assert sorted((repr(r.doc_id), r.n_tokens) for r in scores) == sorted((repr(i), len(WORDS.findall(t or "")) + 1) for i, t in made)
    assert {r.train_tokens for r in scores} == {sum(len(WORDS.findall(t)) + 1 for i, t in made if i and i > 3)}


def test_packing_keeps_every_word(docs, rows):
    found = packing.pack(docs, longest=100, batch_words=400, buckets=4).collect()
    assert sum(r.n_words for r in found) == sum(len(WORDS.findall(t or "")) for _, t in rows)
    batches = collections.Counter((r.padded_words, r.batch) for r in found)
    assert all(size * padded <= 400 for (padded, _), size in batches.items())
    assert all(r.n_words <= r.padded_words for r in found) and len({r.padded_words for r in found}) <= 4


def test_bucket_lengths_are_the_best():
    import itertools

    import numpy as np

    lengths, counts = np.array([1, 2, 5, 9, 10, 30]), np.array([9, 1, 4, 2, 7, 1])
    cost = lambda ends: sum(n * min(e for e in ends if e >= x) for x, n in zip(lengths.tolist(), counts.tolist()))
    best = min(cost([*ends, 30]) for ends in itertools.combinations([1, 2, 5, 9, 10], 2))
    assert cost(packing.bucket_lengths(lengths, counts, 3)) == best


def test_language_model_counts(docs, rows):
    from pyspark.sql import functions as F

    tokens = [(i, [*(w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in WORDS.findall(t or "")), None]) for i, t in rows]
    counts = collections.Counter(w for i, words in tokens if i % 3 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((i, len(w), sum(x in counts for x in w), sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in w)) for i, w in tokens)
    found = sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in language_model.score(docs, F.col("doc_id") % 3 != 0).collect())
    assert [x[:3] for x in found] == [x[:3] for x in want]
    assert all(abs(a[3] - b[3]) < 1e-6 and a[4] < 0 for a, b in zip(found, want))


def test_languages_of_held_out_texts(spark):
    rng, alphabets = random.Random(2), {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrstu"}
    made = [(i, prose(rng, 30, alphabets[lang]), lang) for i, lang in enumerate(list(alphabets) * 40)]
    frame = spark.createDataFrame([*made, (900, None, "aa"), (901, "12 34", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(frame, ~language_id.in_fold("doc_id", 5, 0)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in made)
    assert found[900].lang_pred == found[901].lang_pred == "und"


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    texts = [prose(rng, 60) if i % 2 else prose(rng, 60).upper().replace(" ", "!! ") for i in range(120)]
    frame = spark.createDataFrame([*enumerate(texts), (500, None)], "doc long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None)], "doc long, label int")
    found = {r.doc: r.score for r in quality_votes.score(frame, labels).collect()}
    assert all((found[i] > 0.5) == bool(i % 2) for i in range(120)) and 0 <= found[500] <= 1
