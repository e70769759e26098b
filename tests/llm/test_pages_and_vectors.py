"""Archives and near-duplicate vectors, on small tables made for the tests."""

import hashlib
import math

import numpy as np

from creditmart.llm import links, vectors, warc


def test_archives_round_trip_and_repeat_exactly(spark, work_dir):
    big = "<p>é</p>" * 300
    rows = [(5, "http://a/x y", big), (9, "http://b", big), (1, None, None), (2, "http://c", "tiny"), (7, "http://d", "tiny"), (3, "http://e", big + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifests = [warc.write_archives(pages, f"{work_dir}/{n}", shard_bytes=3000, file_bytes=400) for n in (1, 2)]
    digests = [sorted((r.file, r.sha256) for r in m.collect()) for m in manifests]
    assert digests[0] == digests[1] and len(digests[0]) > 1
    found = {r.page_id: r for r in warc.read_archives(manifests[0], f"{work_dir}/1").collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[page_id].intact
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {5: 9}


def test_vector_links_match_brute_force(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((40, 32))
    near = np.repeat(centres, 5, 0) + 0.15 * random.standard_normal((200, 32))
    near[7] = near[3]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(near)]
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [float("nan")] * 32, 0), (903, [1.0, None], 0), (904, [2.0], 0)]
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = near / np.linalg.norm(near, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.9).sum(1) - 1
    counts = np.array([found[i].n_links for i in range(200)])
    assert (counts <= expected).all() and counts.sum() >= 0.9 * expected.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, *_ in odd)


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(10, 40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (3, 2), (2, 3)]
    found = {r.node: r.component for r in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {k: 100 for k in range(100, 120)} | {2: 2, 3: 2}


def test_links_of_a_lower_cosine_reach_farther_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 1)
    line = vectors.lines(8)[0] / np.linalg.norm(vectors.lines(8)[0])
    across = np.eye(8)[0] - line[0] * line
    across /= np.linalg.norm(across)
    rows = [(i, [float(x) for x in math.sqrt(0.8) * across + side * math.sqrt(0.2) * line]) for i, side in enumerate((-1, 1))]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cosine=0.55).collect()
    assert [r.n_links for r in found] == [1, 1]
