"""Each stage of the corpus pipeline on made-up documents with nulls, copies and repeated rows."""

import random

import pytest

import corpus_pipeline
from creditmart.sources.paths import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def prose():
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    return lambda n: " ".join(pick.choices(vocabulary, k=n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA)


def test_toxic_documents_go(spark, prose):
    rows = [(i, prose(30) + (" you utter moron" if i % 3 == 0 else "")) for i in range(1200)] + [(2000, None), (2001, "")]
    sources = new_work_dir(spark, "labelled")
    spark.createDataFrame([(i, 0, int(i % 3 == 0)) for i in range(900)], "doc_id long, quality int, toxic int").write.parquet(f"{sources}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, table(spark, rows), sources).collect()}
    assert not kept & set(range(900, 1200, 3)) and kept >= {i for i in range(1200) if i % 3} | {2000, 2001}


def test_one_of_each_group_of_copies_stays(spark, prose):
    text, other = prose(80), prose(80)
    near = text.rsplit(" ", 1)[0] + " changed"
    rows = [(5, text), (3, text), (9, near), (7, other), (7, other), (1, None), (2, None), (4, ""), (6, "")]
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7]
    assert corpus_pipeline.drop_near_copies(spark, table(spark, rows).limit(0), "").count() == 0


def test_documents_with_benchmark_items_go(spark, prose):
    item = prose(20)
    sources = new_work_dir(spark, "items")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{sources}/benchmark.parquet")
    rows = [(1, f"{prose(300)} {item} {prose(300)}"), (2, prose(300)), (3, None), (4, "")]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, table(spark, rows), sources).collect()) == [2, 3, 4]


def test_personal_data_is_masked_and_texts_come_back_from_tokens(spark, prose):
    rows = [(1, f"{prose(5)} someone@example.com {prose(5)}"), (2, "naïve ☃ text\n"), (3, None), (4, "")]
    masked = corpus_pipeline.mask_personal_data(spark, table(spark, rows), "")
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert "example.com" not in texts[1] and texts[2] == rows[1][1]
    tokens = {r.doc_id: r for r in corpus_pipeline.tokenise(spark, masked, "").collect()}
    assert {i: r.text for i, r in tokens.items()} == texts
    assert all(tokens[i].token_ids for i in (1, 2)) and not tokens[4].token_ids and not tokens[3].token_ids
