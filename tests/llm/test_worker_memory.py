"""An executor holds few Python workers, each with small tables of its own. All texts are made up for the tests."""

import tracemalloc

import numpy as np
import pytest

from creditmart.llm import jaccard, pii, words


@pytest.fixture
def python_steps(capsys):
    """How often a frame's plan hands its rows to Python."""

    def count(frame):
        capsys.readouterr()
        frame.explain()
        return capsys.readouterr().out.count("ArrowEvalPython")

    return count


def test_personal_data_is_sought_once_for_a_filter_and_its_rows(spark, python_steps):
    docs = spark.createDataFrame([("write to a@b.org",), ("nobody",), (None,)], "text string")
    found = pii.find_spans(docs, "text", "spans").where("size(spans) > 0")
    assert python_steps(found) == 1
    assert [(r.text, [tuple(s) for s in r.spans]) for r in found.collect()] == [("write to a@b.org", [("email", 9, 16, "a@b.org")])]


def test_documents_without_links_need_no_rows_from_the_session(spark, capsys):
    docs = spark.range(3).selectExpr("id", "concat('one two three ', id) AS text")
    found = jaccard.resolve(jaccard.gram_sets(docs, 2, 80).where("size(first) > 99"), 80)
    capsys.readouterr()
    found.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    assert found.columns == ["node", "component"] and found.count() == 0


def test_hashes_of_many_words_leave_little_memory_taken():
    values = words.mix(np.arange(1, 1_000_001, dtype=np.uint64))
    words._powers.cache_clear()
    tracemalloc.start()
    hashes = words.run_hashes(values, 5)
    taken = tracemalloc.get_traced_memory()[0] - hashes.nbytes
    tracemalloc.stop()
    assert taken < 4 << 20
    # A run has the same hash wherever it stands.
    assert len(hashes) == 999_996
    assert all(hashes[i] == words.run_hashes(values[i : i + 5], 5)[0] for i in [*range(65_530, 65_540), 999_995])
