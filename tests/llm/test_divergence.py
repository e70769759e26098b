"""Divergence of sources against counting by hand."""

import re
from collections import Counter, defaultdict

from creditmart.llm import divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows):
    """All parts from dense counts of every kept word in every source."""
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        held[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    out = set()
    for lang, docs in held.items():
        kept = [w for w, n in docs.items() if n >= 3]
        groups = [g for g in counts if g[0] == lang]
        total = {g: sum(counts[g][w] for w in kept) for g in groups}
        share = lambda n, of: 1 + 10**9 * (n + 1) // (of + len(kept))
        both = {w: share(sum(counts[g][w] for g in groups), sum(total.values())) for w in kept}
        for g in groups:
            p = {w: share(counts[g][w], total[g]) for w in kept}
            excess = lambda w, q: (p[w] - q) ** 2 // q
            pairs = [(-sum(excess(w, share(counts[o][w], total[o])) for w in kept), o[1]) for o in groups if o != g]
            terms = [(-excess(w, both[w]), w) for w in kept if counts[g][w] and p[w] > both[w]]
            for part, values in (("pair", pairs), ("term", terms)):
                ranked = sorted(values, key=lambda x: (x[0], x[1].encode()))
                out |= {(*g, part, item, -value, i) for i, (value, item) in enumerate(ranked, 1) if part == "pair" or i <= 200}
    return out


def test_equals_counting_by_hand(spark):
    texts = ["The cat, the DOG", "the cat sat", "été Été the", "", None, "12 %", "dog " * 50 + "cat", "a b c d e f g h", "a b c", "a c x", "The cat, the DOG"]
    rows = [(i, texts[i * 7 % len(texts)], [None, "", "en", "fr"][i % 4], ["s1", "s2", None, "s3", "s4"][i * i % 5]) for i in range(90)]
    rows += [(100 + i, "one text with very many copies", "en", "s1" if i % 3 else "s2") for i in range(400)]
    rows += [(600, "only here", "xx", "s1"), (601, None, "yy", None), (7, texts[5], "fr", "s1"), (7, texts[5], "fr", "s1")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, word int").repartition(4)
    found = divergence.source_divergence(docs).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(rows)


def test_small_blocks_give_the_same(spark, monkeypatch):
    rows = [(i, f"w{i % 5} w{i % 3} common " * (i % 7), "en", f"s{i % 3}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    counts = divergence.word_counts
    monkeypatch.setattr(divergence, "word_counts", lambda texts: counts(texts, block_bytes=200))
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == plain(rows)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_shares_of_huge_counts_are_exact(spark):
    n, total = 3 * 10**13 + 7, 10**14 + 3
    frame = spark.createDataFrame([(n, total, 5), (2, 9, 4)], "n long, total long, words long")
    from pyspark.sql import functions as F

    found = [r[0] for r in frame.select(divergence.share(F.col("n"), F.col("total"), F.col("words"))).collect()]
    assert found == [1 + 10**9 * (n + 1) // (total + 5), 1 + 10**9 * 3 // 13]
