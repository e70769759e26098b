"""Language identification on made-up sentences."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditmart.llm import languages

# Common words of three languages, from which the test invents its texts.
WORDS = {
    "en": "the and of with this that have from which their would there about could other".split(),
    "de": "der und die nicht von werden einer auch nach über können zwischen möglich schon".split(),
    "fr": "le et les dans pour pas une avec être après même très leur cette nous".split(),
}


@pytest.fixture(scope="module")
def texts(spark):
    random = np.random.default_rng(5)
    rows = [(i, lang, " ".join(random.choice(WORDS[lang], 30))) for i, lang in enumerate(list(WORDS) * 40)]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string")


def test_held_out_texts_get_their_language(texts):
    model = languages.learn(texts.where("doc_id % 4 > 0"))
    found = languages.identify(texts.where("doc_id % 4 = 0"), model)
    assert found.where("lang <> lang_pred OR NOT score BETWEEN 0.3 AND 1").count() == 0


def test_odd_texts(spark, texts):
    model = languages.learn(texts.union(spark.createDataFrame([(900, None, "the"), (901, "fr", None), (902, "fr", "12 !")], texts.schema)))
    rows = [(None, 1), ("", 2), ("12 % !", 3), ("THE AND OF WITH THIS THAT HAVE", 4), ("the and of " * 200_000, 5), ("ξυνήθη κόσμον ἅπαντα", 6), ("der und die nicht von", 7), ("der und die nicht von", 7)]
    found = languages.identify(spark.createDataFrame(rows, "text string, score int"), model, score_col="sure").collect()
    assert [r.lang_pred for r in found[:5]] == ["und", "und", "und", "en", "en"]
    assert found[5].rejected and found[5].lang_pred in WORDS
    assert found[6] == found[7] and found[6].lang_pred == "de"
    assert [r.score for r in found] == [1, 2, 3, 4, 5, 6, 7, 7]


def test_nothing_to_learn_from(texts):
    model = languages.learn(texts.limit(0))
    assert {r.lang_pred for r in languages.identify(texts, model).collect()} == {"und"}
    assert languages.identify(texts.limit(0), languages.learn(texts)).count() == 0


def test_a_language_written_in_two_ways_gets_a_centroid_for_each():
    rows = np.eye(4, dtype=float)[[0] * 10 + [1] * 10]
    centroids, _ = languages.cluster(rows, 2)
    assert sorted(centroids.argmax(axis=1)) == [0, 1]


def test_long_texts_are_read_whole(monkeypatch):
    import pyarrow as pa

    text = pa.array(["abc defg " * 100])
    whole = languages.trigram_counts(text)
    assert whole.sum() > 800 and (languages.trigram_counts(pa.array(["abc defg " * 200])).sum() > 1.9 * whole.sum())
