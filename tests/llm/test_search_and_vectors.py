"""Word tokens, ranked search and whitening against a library, brute force and plain algebra."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from plantlytics.llm import ranked_search, whitening, word_tokens
from table_folders import data_dir


@pytest.fixture(scope="module")
def model():
    return word_tokens.read_model()


def test_guessed_words_equal_the_library(model):
    library, own = Tokenizer.from_str(model.decode()), word_tokens.WordEncoder(model)
    draw = random.Random(3)
    # made-up texts of few letters, where greedy guesses are often wrong
    for letters in ("a", "ab ", "thein ", " \n\t'sdl1%é中࢏A\x85\x1c", "=-* ", ["<|endoftext|>", " ", "a", "<|", "\n"]):
        texts = ["".join(draw.choices(letters, k=draw.randint(0, 90))) for _ in range(500)]
        for text, ids, want in zip(texts, own.encode_all(texts), library.encode_batch(texts, add_special_tokens=False)):
            assert ids.tolist() == want.ids, text
            assert own.decode(want.ids) == library.decode(want.ids, skip_special_tokens=False) == text


def test_long_words(model):
    text = "".join(random.Random(4).choices("abcde", k=50_000)) + " " * 50_000 + "a" * 50_000
    want = Tokenizer.from_str(model.decode()).encode(text, add_special_tokens=False).ids
    assert word_tokens.WordEncoder(model).encode_all([text, ""])[0].tolist() == want


def test_word_tokens_keep_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "a b", "x"), (2, "", None)],
                                 "doc_id long, text string, token_ids string")
    found = word_tokens.decode(word_tokens.encode(docs, model), model).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in found) == [(0, "a b"), (1, ""), (1, ""), (2, "")]
    assert word_tokens.encode(docs.limit(0), model).count() == 0


def test_token_digests(spark, model):
    library = Tokenizer.from_str(model.decode())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(data_dir("odd") + "/documents.parquet").collect()}
    found = word_tokens.token_digests(spark, data_dir("odd")).collect()
    assert len(found) >= len(texts)
    for r in found[:200]:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def _scores(docs, items, most=10):
    """Every item's best documents, each pair scored by itself."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = [(key, Counter(term.findall((text or "").translate(lower)))) for key, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        terms, best = set(term.findall((text or "").translate(lower))), []
        for key, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if t in c)
            if score:
                best.append((-score, key is None, key or 0))
        out += [(item, i + 1, None if none else key, -s) for i, (s, none, key) in enumerate(sorted(best)[:most])]
    return sorted(out, key=str)


def test_search_equals_brute_force(spark, monkeypatch):
    draw = random.Random(6)
    text = lambda k: " ".join(draw.choices(["the", "The", "of", "é中", "x1", "Q"] + [f"w{i}" for i in range(40)], k=k))
    docs = [(i, text(draw.randint(0, 60))) for i in range(1500)] + [(2000 + i, "same words here w1") for i in range(30)]
    docs += [(None, "same words here w1"), (3000, None), (3001, ""), (3002, "w1 " * 30_000), docs[3], docs[3]]
    items = [(i, text(draw.randint(1, 12))) for i in range(30)] + [(90, "same"), (90, "same"), (91, None), (92, "?!"), (93, "unseen")]
    d = spark.createDataFrame([(*r, "clash") for r in docs], "doc_id long, text string, score string").repartition(7)
    q = spark.createDataFrame([(*r, "clash") for r in items], "item_id long, text string, rank string")
    want = _scores(docs, items)
    assert sorted(map(tuple, ranked_search.search(d, q).collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 10)
    assert sorted(map(tuple, ranked_search.search(d, q).collect()), key=str) == want
    assert ranked_search.search(d.limit(0), q).count() == ranked_search.search(d, q.limit(0)).count() == 0


def test_search_of_a_folder(spark):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").select(key, "text").collect()]
    found = ranked_search.best_documents(spark, data_dir("odd")).collect()
    assert sorted(map(tuple, found), key=str) == _scores(read("documents", "doc_id"), read("benchmark", "item_id"))


def test_inertia_counts_eigenvalues():
    draw = np.random.default_rng(1)
    for n in (1, 2, 7, 30):
        a = draw.standard_normal((n, n))
        a += a.T
        for at in (-3.0, 0.0, 0.5):
            assert whitening.eigenvalues_above(a, at) == (np.linalg.eigvalsh(a) > at).sum()
    assert whitening.eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0.0) == 1


def test_components_equal_plain_eigenvectors():
    draw = np.random.default_rng(2)
    x = draw.standard_normal((400, 48)) * draw.random(48)
    x[:, 1] = x[:, 0]  # one eigenvalue is zero
    for c in (np.cov(x.T), np.cov(x[:20].T), np.eye(40), np.diag([5.0, 5, 5, 1, 0])):
        values, vectors = whitening.leading_components(c)
        want = np.linalg.eigvalsh(c)[::-1]
        assert len(values) == min(32, (want > 1e-12).sum())
        assert np.allclose(values, want[:len(values)], rtol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        assert np.allclose(c @ vectors, vectors * values, atol=1e-12)
    assert len(whitening.leading_components(np.zeros((4, 4)))[0]) == 0


def test_whitened_rows(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(v) for v in draw.standard_normal(6)], None) for i in range(300)]
    odd = [(900, None, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (902, [math.nan] * 6, None), (903, [math.inf] * 6, None),
           (904, [1.0], None), (905, [], None), (906, [1e300] * 6, None)]
    docs = spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<double>, deviation string")
    vectors = whitening.usable(docs)
    learnt = whitening.fit(vectors)
    found = sorted(whitening.whiten(vectors, learnt).collect(), key=lambda r: r.row.vec_id)
    assert [r.row.vec_id for r in found] == sorted([0, *range(300)])
    x = np.floor(64 * np.array([r.row.embedding for r in found])).astype(int)
    assert [r.deviation for r in found] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    white = np.array([r.whitened for r in found])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(6), atol=1e-12)
    assert whitening.identity_error(vectors, learnt) < 1e-12
    assert whitening.fit(vectors.limit(0)) is None


def test_whitened_components_of_a_folder(spark):
    found = whitening.whitened_components(spark, data_dir("sf0.001")).toPandas()
    assert set(found.groupby("vec_id").size()) == {32} and found.identity_error.max() < 1e-9
    shares = found.groupby("component").explained.first()
    assert (shares.diff().dropna() <= 0).all() and 0 < shares.sum() <= 1
