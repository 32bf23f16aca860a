"""Operators that treat each document by itself, against independent counts."""

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from plantlytics.llm import decontamination, language, quality_rules, simhash, tokenization

LONG = "word " * 30_000
ODD_TEXTS = [None, "", " \n\t", "a", "x" * 5000, LONG, "The end.\nThe end.", "é中 ß\x85\xa0z", "A b C d e f g h i j k"]
SCHEMA = "doc_id long, text string, row string, text_crc32 string"


@pytest.fixture
def odd_docs(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return tokenization.read_ranks()


def test_tree_encoder_equals_tiktoken(ranks):
    import base64

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=tokenization.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    draw = random.Random(5)
    bits = ["a", "b", " ", "  ", "\n", "'s", "'", "ll", "1", "%", "é", "\x1c", "\u3000", "中", "the ", "don't", "\x85"]
    for leaf in (1, 3, 16):
        tree = tokenization.TreeEncoder(ranks, leaf=leaf)
        for _ in range(1000):
            text = "".join(draw.choices(bits, k=draw.randint(0, 50)))
            assert tree.encode(text) == plain.encode_ordinary(text)
            assert tree.decode(tree.encode(text)) == text.encode()


def test_long_texts_without_white_space_are_encoded_once(ranks):
    class Counted:
        def __init__(self, bpe):
            self.bpe, self.chars = bpe, 0

        def encode_ordinary(self, text):
            self.chars += len(text)
            return self.bpe.encode_ordinary(text)

    draw = random.Random(6)
    for letters in ("中文字符没有空格", "中文。字符，没有空格", "a+b/c9", "abc\xa0", "- "):  # made-up texts
        text = "".join(draw.choices(letters, k=40_000))
        tree = tokenization.TreeEncoder(ranks)
        plain = tree._bpe
        tree._bpe = Counted(plain)
        assert tree.encode(text) == plain.encode_ordinary(text)
        assert tree._bpe.chars == len(text)


def test_tokens_round_trip(odd_docs, ranks):
    found = tokenization.decode(tokenization.encode(odd_docs, ranks, keep=("doc_id", "text")), ranks).collect()
    assert len(found) == odd_docs.count()
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in found)


def test_language_learns_and_marks_unknown(spark):
    words = {"aa": ["bada", "dabo", "bodu"], "bb": ["kixe", "xike", "zexi"]}  # two made-up languages
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(words[lang], k=20)), lang) for i in range(40) for lang in words]
    learnt = language.language_prototypes(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([("bodu bada", "aa"), ("zexi", "bb"), (None, "und"), ("12 !", "und")],
                                  "text string, lang_pred string")
    found = language.predict_language(asked, learnt).collect()
    assert [r.lang_pred for r in found] == [r.row.lang_pred for r in found]
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.predict_language(asked, {}).collect()} == {"und"}


def test_contamination_spans(spark, odd_docs):
    item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([("i1", item), ("i1", item), ("i2", "Short item"), ("i3", None), ("i4", "...")],
                                  "item_id string, text string")
    docs = spark.createDataFrame([
        (1, "Start ONE two, three four five six seven eight nine ten! End"),
        (2, "one two three four five six seven eight nine"), (3, "a short item."), (4, None)], "doc_id long, text string")
    found = {r.row.doc_id: r for r in decontamination.find_contamination(docs, items).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i]["items"]) for i in (1, 2, 3, 4)] == [
        (12, 10, ["i1"]), (9, 0, []), (3, 2, ["i2"]), (0, 0, [])]
    assert [found[i].clean_text for i in (1, 3, 4)] == ["Start ! End", "a .", None]
    assert decontamination.find_contamination(odd_docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_contamination_in_blocks_equals_one_pass(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"item number {i} has these few words") for i in range(20)], "item_id int, text string")
    docs = spark.createDataFrame([(i, f"x item number {i} has these few words and item number 3 has these few words")
                                  for i in range(20)], "doc_id int, text string")
    columns = ["row.doc_id", "n_words", "n_hit", "items", "clean_text"]
    whole = decontamination.find_contamination(docs, items).select(columns).collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    assert sorted(decontamination.find_contamination(docs, items).select(columns).collect()) == sorted(whole)


def _measured(text):
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(again))


def test_quality_measures():
    draw = random.Random(2)
    texts = ["".join(draw.choices(["a ", "b ", "c\n", "#", "é ", "\u3000", "\t"], k=draw.randint(0, 80))) for _ in range(300)]
    for text in [*(t for t in ODD_TEXTS if t != LONG), *texts]:
        assert quality_rules.measure(text) == _measured(text)
    assert quality_rules.measure(LONG)[4] == 30_000


def test_common_lines_go_and_empty_shells_are_rejected(spark):
    notice = "All rights of this made-up site are reserved, says the footer."
    own = [f"{i}th text " + " ".join(f"w{chr(97 + i % 26)}{chr(97 + k)}{i // 26 * 'z'}" for k in range(12)) for i in range(60)]
    rows = [(i, f"{t}\n{notice}", "site") for i, t in enumerate(own)] + [(100, notice, "site"), (101, notice, None)]
    found = {r.row.doc_id: r for r in quality_rules.apply_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0].clean_text == own[0] and found[0].kept
    assert not found[100].base_failed and not found[100].kept
    assert found[101].kept and found[101].clean_text == notice


@pytest.mark.parametrize("most", [quality_rules.MOST_BROADCAST_LINES, 0])
def test_common_lines_on_large_and_small_hosts(spark, monkeypatch, most):
    monkeypatch.setattr(quality_rules, "MOST_BROADCAST_LINES", most)
    # made-up sites: 30 of 1,000 texts carry a notice on the large one, 3 of 4 on the small one
    own = lambda i: " ".join(f"w{chr(97 + k)}{''.join(chr(97 + int(d)) for d in str(i))}" for k in range(12))
    rows = [(i, own(i) + "\nLicence notice" * (i < 30), "large") for i in range(1000)]
    rows += [(i, own(i) + "\nLicence notice" * (i < 2003), "small") for i in range(2000, 2004)]
    rows += [(i, own(i) + "\nLicence notice", "two") for i in range(3000, 3002)]
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.row.doc_id for r in found if "notice" in r.clean_text} == {3000, 3001}
    assert len(found) == len(rows) and all(r.kept for r in found)


def test_pages_of_furniture_are_rejected(spark):
    # made-up pages: a menu of 300 words with 4, 12 or 40 words of their own
    word = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    menu = "\n".join(" ".join(f"m{word(10 * line + k)}" for k in range(10)) for line in range(30))
    rows = [(i, menu + "\n" + " ".join(f"w{word(100 * i + k)}" for k in range((4, 12, 40)[i % 3])), "site") for i in range(30)]
    rows.append((30, "a text of " + " ".join(f"v{word(k)}" for k in range(9)), "site"))
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.row.doc_id for r in found if r.kept} == {i for i in range(30) if i % 3 == 2} | {30}


def test_operators_keep_odd_rows(odd_docs, spark):
    docs = odd_docs.withColumn("source", F.lit(None).cast("string"))
    n = docs.count()
    assert quality_rules.apply_rules(docs).count() == n
    assert simhash.with_fingerprint(docs).count() == n
    assert quality_rules.apply_rules(docs.limit(0)).count() == 0


def test_fingerprint_majority():
    import xxhash

    text = "Ab c\td E f g"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
