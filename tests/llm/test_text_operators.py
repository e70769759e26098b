"""Text operators against brute force, on small tables with odd rows. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditmart.llm import bpe, decontaminate, jaccard, katz, keyed, license_rules, licenses, pii, repeats, toxicity

SCHEMA = "doc_id long, text string, block int, id string"


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Several blocks even for small tables, so that they have to ask each other."""
    monkeypatch.setattr(keyed.in_blocks, "__defaults__", (4000,))


def corpus():
    """Random prose with copies, near copies, shared passages and odd rows; extra columns have names used inside."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage = prose(70)
    texts = [prose(pick.randrange(1, 200)) for _ in range(60)]
    texts += [f"{prose(9)} {passage} {prose(7)}" for _ in range(12)] + texts[:5] * 2
    base = texts[70].split()
    texts += [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(8)]
    texts += [None, "", " \t\n", "one", "two words", "x" * 9000, "same " * 400]
    return [(i * 3, text, 1, "a") for i, text in enumerate(texts)]


def tokens(text, lower=True):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text) if lower else text)


def test_repeated_passages_match_brute_force(spark):
    rows = corpus()
    first, expected = {}, {}
    for i, text, *_ in rows:
        words = tokens(text, lower=False)
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at : at + 50]), i)
    for i, text, *_ in rows:
        words = tokens(text, lower=False)
        gone = {k for at in range(len(words) - 49) if first[tuple(words[at : at + 50])] < i for k in range(at, at + 50)}
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = repeats.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    assert sum(x[1] for x in expected.values()) > 500


def test_near_copies_match_brute_force(spark):
    rows = corpus()
    grams = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := tokens(text)) else set() for i, text, *_ in rows}
    part = {i: i for i in grams}
    for a in grams:
        for b in grams:
            shared = len(grams[a] & grams[b])
            if a < b and shared and 100 * shared >= 80 * len(grams[a] | grams[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    found = jaccard.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(grams[i]), part[i]) for i in grams}


def test_backoff_probabilities_add_up_and_match_brute_force(spark):
    rows = corpus()
    found = {r.doc_id: r for r in katz.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 2 == 0).collect()}
    texts = {i: [*tokens(text), None] for i, text, *_ in rows}
    words, pairs = Counter(), Counter()
    for i, text in texts.items():
        if i % 2 == 0:
            words.update(text)
            pairs.update(zip([None, *text[:-1]], text))
    times = lambda counts: [sum(n == r for n in counts.values()) for r in range(1, katz.TOP + 2)]
    model = katz.Model([sum(words.values()), len(words), *times(words), *times(pairs)])
    single = lambda w: float(model.word(np.array([words[w]]))[0])
    kept = lambda n: float(model.less(np.array([n]), model.of_pairs)[0])

    def chances(history):
        after = {w: n for (h, w), n in pairs.items() if h == history}
        total = sum(map(kept, after.values()))
        seen = words[history] + (total > words[history] * (1 - 1e-6))
        weight = (1 - total / seen) / (1 - sum(map(single, after))) if after else 1.0
        return lambda w: kept(after[w]) / seen if w in after else weight * single(w)

    by_history = {h: chances(h) for h in {None, *words}}
    for h in (None, "w1", "same"):
        assert sum(map(by_history[h], words)) + by_history[h]("never seen") == pytest.approx(1, abs=1e-6)
    for i, text in texts.items():
        score = sum(math.log10(by_history.get(h, single)(w)) for h, w in zip([None, *text[:-1]], text))
        assert found[i].score == pytest.approx(score, rel=1e-4)
        assert (found[i].n_tokens, found[i].n_known) == (len(text), sum(words[w] > 0 for w in text))


def test_backoff_after_words_with_very_many_occurrences(spark, monkeypatch):
    times = 50_000_001

    class Repeated(katz.Tokens):
        """Counts as if the training texts occurred very often."""

        def __init__(self, table, cleared):
            katz_tokens.__init__(self, table, cleared)
            self.counts = self.counts * times

    katz_tokens = katz.Tokens
    monkeypatch.setattr(katz, "Tokens", Repeated)
    docs = spark.createDataFrame([(0, "a b", 1, "a"), (2, "c b", 1, "a"), (1, "a c", 1, "a")], SCHEMA)
    found = {r.doc_id: r.score for r in katz.score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    unseen = 1 / (times + 1) / (1 - 1 / 3)
    assert found[1] == pytest.approx(math.log10(times / (2 * times + 1) * unseen / 6 * unseen / 3), abs=1e-6)


def test_bpe_joins_pairs_by_rank_and_round_trips(spark):
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, " é".encode(): 259}
    texts = ["abc abcbc é 日本\x00", "", None, "aab" * 500, "   x’s it's ²½"]
    docs = spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], SCHEMA)
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).orderBy("doc_id").collect()
    assert [bytes(r["bytes"]).decode() for r in rows] == [t or "" for t in texts]
    assert rows[0].ids[:4] == [258, 32, 258, 257] and rows[3].ids[:2] == [97, 256]


def test_license_phrases_and_labels(spark):
    texts = ["Licensed under the Apache License, Version 2.0. CC-BY; all rights RESERVED", None, "", "cc by cc by", "SPDX-License-Identifier: MIT", "the mit of nothing"]
    rows = licenses.scan_licenses(spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    assert [(p.label, p.start, p.end) for p in rows[0].phrases] == [("cc-by", 8, 10), ("reserved", 10, 13)]
    assert [(d.label, d.start, d.end) for d in rows[0].detections] == [("apache-2.0", 0, 8)]
    assert [r.n_words for r in rows] == [13, 0, 0, 4, 4, 4]
    assert [len(r.phrases) for r in rows[1:4]] == [0, 0, 2]
    assert [d.label for d in rows[4].detections] == ["mit"] and not rows[5].detections


def forms(pattern):
    """Every text that a rule's pattern accepts, with nines for digits and one round for each repetition."""
    pattern = pattern.replace("[0-9]{2}", "99").replace("[cs]", "(c|s)").replace(")+", ")")

    def choices(at):
        done, here = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                done, here, at = done + here, [""], at + 1
                continue
            part, at = choices(at + 1) if pattern[at] == "(" else ([pattern[at]], at)
            at += 1
            if pattern[at : at + 1] == "?":
                part, at = [*part, ""], at + 1
            here = [a + b for a in here for b in part]
        return done + here, at

    return choices(0)[0]


def test_every_form_of_a_licence_rule_holds_one_of_its_keywords():
    rules = [(keywords, pattern) for _, keywords, _, pattern in license_rules.rules()] + [(keywords, words) for _, keywords, words in license_rules.PHRASES]
    for keywords, pattern in rules:
        accepted = forms(pattern)
        assert all(re.fullmatch(pattern, form) for form in accepted[:50])
        assert not [form for form in accepted if not set(form.split()) & set(keywords.split())][:3]


def test_licence_names_written_as_one_word_or_in_full(spark):
    expected = {"Licensed under GPLv2": "gpl-2.0", "released under the GPL3": "gpl-3.0", "Open Software License 3.0": "osl-3.0", "licensed under OSL 3.0": "osl-3.0"}
    expected |= {
        "Apache License 1.1": "apache-1.1",
        "This file: Apache Software License, Version 1.1.": "apache-1.1",
        "Licensed under the Apache License, Version 2.0": "apache-2.0",
        "European Union Public Licence v1.2": "eupl-1.2",
        "Released under the MIT Licence": "mit",
        "GNU Lesser General Public License": "lgpl",
        "GNU General Public License version 3": "gpl-3.0",
        "Open Database License v1.0": "odbl-1.0",
    }
    rows = licenses.scan_licenses(spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(expected)], SCHEMA)).orderBy("doc_id").collect()
    assert [[d.label for d in r.detections] for r in rows] == [[label] for label in expected.values()]


def test_items_are_found_inside_long_documents(spark):
    pick = random.Random(3)
    prose = lambda n: " ".join(f"v{pick.randrange(5000)}" for _ in range(n))
    items = [(i, prose(pick.choice([5, 20, 45, 130]))) for i in range(20)] + [(98, "too short"), (99, None)]
    texts = [f"{prose(3000)} {items[i][1].upper()} {prose(900)}" for i in range(20)] + [prose(4000), None, "", items[3][1]]
    docs = spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], SCHEMA)
    found = decontaminate.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)} | {(23, 3)}


def test_items_are_found_among_repeated_lines(spark):
    pick = random.Random(4)
    items = [(i, " ".join(f"v{pick.randrange(5000)}" for _ in range(21))) for i in range(60)]
    texts = [f"{f'menu{i} ' * 40}{text} {f'menu{i} ' * 40}" for i, text in items]
    docs = spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], SCHEMA)
    found = decontaminate.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(60)}


def test_personal_data_and_revealing_terms(spark):
    # Addresses and numbers are made up; the card number is a published test number.
    secret = "jo.d@mail.example.com"
    texts = [f"note {i} from zanthor {secret} item{i}" for i in range(6)] + ["nothing here at all"] * 60
    texts += ["a_b@x.org_c@y.net 10.0.0.256 10.1.2.3 card 4111 1111 1111 1111 or +1 (555) 010-9999", None, ""]
    docs = spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in pii.sanitise(docs).collect()}
    assert [s.kind for s in rows[0].spans] == ["email", "term", "term", "term"]
    assert "zanthor" not in rows[0].clean and secret not in rows[0].clean
    assert [(s.kind, s.value) for s in rows[66].spans] == [
        ("email", "a_b@x.org"),
        ("email", "_c@y.net"),
        ("ip", "10.1.2.3"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert rows[67].clean is None and rows[67].spans == [] and rows[68].clean == "" and rows[10].clean == texts[10]


def test_copies_and_distance_do_not_hide_revealing_terms(spark):
    # The address and the names are made up.
    secret = "jo.d@mail.example.com"
    texts = [f"zanthor {way} {secret} of the old mill by the long river near quibbly" for way in ("writes to", "asks", "calls on", "hears from")]
    texts += texts[:1] * 100 + [f"plain text {i} of the old mill by the long river" for i in range(2000)]
    rows = pii.sanitise(spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], SCHEMA)).where("doc_id < 104").collect()
    assert {r.clean.split()[0] for r in rows} == {r.clean.split()[-1] for r in rows} == {"[term]"}
    assert all("of the old mill by the long river" in r.clean for r in rows)


def test_revealing_terms_are_masked_without_their_value(spark):
    # The address and the name are made up.
    texts = [f"note {i} from zanthor jo.d@mail.example.com item{i}" for i in range(6)] + ["We met Zanthor's friend"] + ["nothing here at all by mail"] * 60
    rows = {r.doc_id: r for r in pii.sanitise(spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert rows[6].clean == "We met [term]'s friend" and [tuple(s) for s in rows[6].spans] == [("term", 7, 14, "Zanthor")]
    assert rows[7].clean == texts[7] and rows[7].spans == []


def test_toxicity_is_learnt_and_covers_misspellings(spark):
    # Mild insults in random words, made up for the test.
    pick = random.Random(2)
    prose = lambda: [f"{a}{b}" for a, b in zip(pick.choices(["lo", "mi", "ra", "te"], k=40), pick.choices(["ne", "su", "ka"], k=40))]
    toxic = lambda word: " ".join([*prose(), word, *prose()])
    rows = [(i, toxic(pick.choice(["blockhead", "nitwit"])) if i % 2 else " ".join(prose() + prose()), 1, "a") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.learn(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    new = [toxic("blockheads"), toxic("nitwitt"), " ".join(prose() * 2), "", None]
    scores = [r.score for r in toxicity.score_toxicity(spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(new)], SCHEMA), model).orderBy("doc_id").collect()]
    assert min(scores[:2]) > 0.5 > scores[2] and all(0 <= s <= 1 for s in scores)


def test_questions_take_no_more_rows_than_keys():
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 300, dtype=np.uint64) << np.uint64(1))
    counts = np.arange(300, dtype=np.uint32)
    for ranges in (1, 4, 16, 100_000):
        asked = keyed.ask(5, keys, counts, ranges)
        assert asked.num_rows <= min(ranges, len(keys))
        found = [keyed.entries(asked.slice(i, 1), np.uint32) for i in range(asked.num_rows)]
        assert np.concatenate([f[0] for f in found]).tolist() == keys.tolist()
        assert np.concatenate([f[1] for f in found]).tolist() == counts.tolist()
    assert keyed.ask(5, keys[:0], counts[:0], 16).num_rows == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeats.remove_repeated_passages(none).count() == 0
    assert jaccard.near_copies(none).count() == 0
    assert katz.score_texts(none, F.lit(True)).count() == 0
    assert pii.sanitise(none).count() == 0
    assert decontaminate.contaminated(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
