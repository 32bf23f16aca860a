"""Every pipeline stage on odd rows, and what each does to ordinary ones."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, extra map<string, int>"
draw = random.Random(11)
WORDS = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]


def prose(n: int) -> str:
    """Made-up words for the test; no two calls share a passage."""
    return " ".join(draw.choices(WORDS, k=n))


PLAIN, PASSAGE, QUESTION = prose(80), prose(60), prose(15)
TEXTS = {
    1: PLAIN,
    2: PLAIN,
    3: f"{prose(50)}\n{PASSAGE}\n{prose(50)}",
    4: f"{prose(50)}\n{PASSAGE}\n{prose(50)}",
    5: f"{prose(40)} {QUESTION} {prose(40)}",
    6: "too short",
    7: None,
    8: "",
    9: prose(20_000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("q1", QUESTION), (None, None)], "item_id string, text string").write.parquet(
        path + "/benchmark.parquet")
    return path


def documents(spark, ids):
    rows = [(i, TEXTS[i], None, "site", None, "clash", {"a": 1}) for i in ids]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0])
def test_stages_take_odd_rows_and_empty_tables(spark, folder, stage):
    name, run = stage
    docs = documents(spark, [*TEXTS, 7, 9])
    found = run(spark, docs, folder)
    assert name == "tokenization" or found.columns == docs.columns
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    assert ids <= set(TEXTS) and {3, 4, 5, 9} <= ids
    assert run(spark, docs.limit(0), folder).count() == 0


def test_all_stages(spark, folder):
    docs = documents(spark, TEXTS)
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), SCHEMA)
        seen.append({r.doc_id: r.text for r in docs.collect()})
    rules, copies, repeats, benchmark = seen
    assert set(rules) == {1, 2, 3, 4, 5, 9}
    assert set(copies) == {1, 3, 4, 5, 9}
    assert PASSAGE in copies[3] and PASSAGE not in repeats[3] and PASSAGE not in repeats[4]
    assert QUESTION in repeats[5] and QUESTION not in benchmark[5]
    assert benchmark[1] == PLAIN and benchmark[9] == TEXTS[9]
    tokens = corpus_pipeline.tokens(spark, docs, folder).collect()
    assert {r.doc_id: r.decoded_text for r in tokens} == benchmark
    assert all(r.n_tokens == len(r.token_ids) for r in tokens)
