"""How far the vocabulary of each source lies from that of its language and of the other sources.

Identical texts of a language are split into words once, with the number of copies that each source holds as
weights. Texts travel once, to blocks of one language and source, so that a block meets few words and sends
little. What is compared afterwards are counts: for each word only the sources that use it, and for all
words that a source lacks one shared term.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditmart.llm.links import keep, small_side

#: Separators of words: every ASCII character that is not a letter.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that a word has to occur in, and words reported for each source at most.
LEAST_DOCS, REPORTED = 3, 200
#: Bytes of text in a block; a longer single text makes a block of its own size. And bytes split into words at once.
BLOCK_BYTES, SLICE_BYTES = 16 << 20, 4 << 20
#: Shares are whole numbers of this many parts.
PARTS = 1_000_000_000


def count_words(texts: pa.Array, owners: np.ndarray, source: np.ndarray, copies: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Words, the source of each, its occurrences and the documents that hold it.

    Text number owners[i] has copies[i] copies in source[i]; owners are in order, and every text has one at least.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN)
    text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    words = split.flatten().dictionary_encode()
    word = words.indices.to_numpy().astype(np.int64)
    size = max(len(words.dictionary), 1)
    used = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)[word] if len(word) else np.empty(0, bool)
    pair, times = np.unique((text * size + word)[used], return_counts=True)
    text, word = pair // size, pair % size
    first, last = np.searchsorted(owners, text), np.searchsorted(owners, text, side="right")
    each = last - first
    owner = np.repeat(first - np.cumsum(each) + each, each) + np.arange(each.sum())
    pair, place = np.unique(source[owner] * size + np.repeat(word, each), return_inverse=True)
    total = lambda values: np.bincount(place, values, len(pair)).astype(np.int64)
    return words.dictionary.take(pa.array(pair % size)), pair // size, total(np.repeat(times, each) * copies[owner]), total(copies[owner])


def _count_block(texts: pa.Table, weights: pa.Table) -> pa.Table:
    """Word counts of the texts of one block that weights name; a text that occurs again in the block is skipped."""
    found = {"lang": [], "source": [], "word": [], "n": [], "docs": []}
    wanted = dict(zip(weights["digest"].to_pylist(), weights["copies"].to_pylist()))
    chosen, digests = [], texts["digest"].to_pylist()
    for i, digest in enumerate(digests):
        if digest in wanted:
            chosen.append((i, wanted.pop(digest)))
    sizes = np.cumsum([0, *pc.binary_length(texts["text"]).take([i for i, _ in chosen]).to_pylist()])[:-1] // SLICE_BYTES if chosen else np.empty(0)
    for part in np.unique(sizes):
        here = [chosen[i] for i in np.flatnonzero(sizes == part)]
        pairs = [(k, c["source"], c["n"]) for k, (_, copies) in enumerate(here) for c in copies]
        owners, names, copies = zip(*pairs)
        sources = pa.array(names, pa.string()).dictionary_encode()
        rows = texts["text"].take([i for i, _ in here]).combine_chunks()
        word, source, n, docs = count_words(rows, np.array(owners), sources.indices.to_numpy().astype(np.int64), np.array(copies))
        found["word"].append(word.cast(pa.string()))
        found["source"].append(sources.dictionary.take(pa.array(source)))
        found["n"].append(pa.array(n))
        found["docs"].append(pa.array(docs))
        found["lang"].append(pa.repeat(texts["lang"][0], len(word)).cast(pa.string()))
    kinds = {"lang": pa.string(), "source": pa.string(), "word": pa.string(), "n": pa.int64(), "docs": pa.int64()}
    return pa.table({name: pa.chunked_array(found[name], kind) for name, kind in kinds.items()})


def word_counts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame]:
    """Counts of the kept words, and the groups of languages and sources that occur.

    docs has lang, source and text without nulls, and `spread`, a number by which rows of a group are dealt to
    blocks. Counts: (lang, word, uses), uses listing (source, n) for every source that holds the word. Groups: (lang, source).
    """
    digest = F.unhex(F.sha2("text", 256))
    groups = keep(docs.groupBy("lang", "source").agg(F.floor(F.sum(F.octet_length("text")) / block_bytes + 1).alias("parts")), "groups")
    block = F.xxhash64("lang", "source", F.pmod("spread", "parts")).alias("block")
    dealt = docs.join(small_side(groups), ["lang", "source"]).select("lang", "source", "text", digest.alias("digest"), block)
    same = dealt.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"), F.min("block").alias("block"))
    texts = keep(same.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"), F.min_by("block", "source").alias("block")), "texts")
    counts = dealt.select("block", "lang", "digest", "text").groupBy("block").cogroup(texts.select("block", "digest", "copies").groupBy("block")).applyInArrow(
        _count_block, "lang string, source string, word string, n bigint, docs bigint")
    by_word = counts.repartition("lang", "word").groupBy("lang", "word", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = by_word.groupBy("lang", "word").agg(F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCS)
    return keep(kept.drop("docs"), "word_counts"), groups.select("lang", "source")


def share(n: Column, total: Column, words: Column) -> Column:
    """A word's share with one added to every count, 1 + floor(PARTS * (n + 1) / (total + words)), without rounding for counts of any size."""
    div = lambda a, b: F.call_function("div", a, b)
    large = lambda value: value.cast("decimal(19,0)")
    return 1 + F.when(n < (1 << 63) // PARTS - 1, div(PARTS * (n + 1), total + words)).otherwise(div(large(F.lit(PARTS)) * large(n + 1), large(total + words)))


def excess(p: Column, q: Column) -> Column:
    """How much a share stands out against another: the squared difference by the other, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _totals(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """For each group its `total` of kept words, that of its language, their number `words`, and the share `p0` of a word it lacks."""
    used = counts.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    words = counts.groupBy("lang").agg(F.count("*").alias("words"))
    out = groups.join(used, ["lang", "source"], "left").join(words, "lang", "left").fillna(0, ["total", "words"])
    out = out.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang")))
    return out.withColumn("p0", F.when(F.col("words") > 0, share(F.lit(0).cast("bigint"), F.col("total"), F.col("words"))))


def standing_out(counts: DataFrame, totals: DataFrame, most: int = REPORTED) -> DataFrame:
    """(lang, source, item, value, rank) of the words that each source uses more than its language does, up to `most`."""
    used = counts.withColumn("lang_n", F.aggregate("uses", F.lit(0).cast("bigint"), lambda s, use: s + use.n)).select("lang", "word", "lang_n", F.inline("uses"))
    used = used.join(small_side(totals), ["lang", "source"])
    used = used.select("lang", "source", F.col("word").alias("item"), share(F.col("n"), F.col("total"), F.col("words")).alias("p"), share(F.col("lang_n"), F.col("lang_total"), F.col("words")).alias("q"))
    return _ranked(used.where("p > q").select("lang", "source", "item", excess(F.col("p"), F.col("q")).alias("value"))).where(F.col("rank") <= most)


def between_sources(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, source, item, value, rank) for every other source of the same language, summed over all kept words.

    Words that neither source has all count the same; so the sum starts from them, is corrected by the words of
    each source, taken together where their counts are equal, and then by the words that both have.
    """
    side = lambda name, *more: small_side(totals.select("lang", F.col("source").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("total", "words", "p0", *more)]))
    sources, items = side("source"), side("item")
    p0, q0 = F.col("source_p0"), F.col("item_p0")
    p = share(F.col("n"), F.col("source_total"), F.col("source_words"))
    q = share(F.col("m"), F.col("item_total"), F.col("item_words"))
    neither = excess(p0, q0)
    pairs = sources.join(items, "lang").where("source <> item").select("lang", "source", "item", F.coalesce(F.col("source_words") * neither, F.lit(0)).alias("value"))
    alike = keep(counts.select("lang", F.inline("uses")).groupBy("lang", "source", "n").agg(F.count("*").alias("alike")), "equal_counts")
    mine = alike.join(sources, ["lang", "source"]).withColumn("p", p).join(items, "lang").where("source <> item")
    mine = mine.select("lang", "source", "item", (F.col("alike") * (excess(F.col("p"), q0) - neither)).alias("value"))
    theirs = alike.select("lang", F.col("source").alias("item"), F.col("n").alias("m"), "alike").join(items, ["lang", "item"]).withColumn("q", q).join(sources, "lang").where("source <> item")
    theirs = theirs.select("lang", "source", "item", (F.col("alike") * (excess(p0, F.col("q")) - neither)).alias("value"))
    both = counts.select("lang", "uses", F.inline("uses")).join(sources, ["lang", "source"]).withColumn("p", p)
    both = both.select("lang", "source", "p", "source_p0", F.inline(F.transform("uses", lambda use: F.struct(use.source.alias("item"), use.n.alias("m"))))).where("source <> item")
    both = both.join(items, ["lang", "item"]).withColumn("q", q)
    both = both.select("lang", "source", "item", (excess(F.col("p"), F.col("q")) - excess(F.col("p"), q0) - excess(p0, F.col("q")) + neither).alias("value"))
    return _ranked(pairs.union(mine).union(theirs).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def _ranked(values: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of each language departs in its use of words.

    Words are runs of letters, with every character beyond ASCII taken as one and A-Z in lower case; only those
    in LEAST_DOCS documents of the language count. Part "pair" compares a source with every other, part "term" lists
    the words by which it stands out from its language. Null texts, languages and sources count as
    empty ones, copies and repeated rows each count, and an empty table gives no rows.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    texts = docs.select(blank("lang"), blank("source"), blank("text"), F.xxhash64(id_col, "text").alias("spread"))
    counts, groups = word_counts(texts)
    totals = keep(_totals(counts, groups), "totals")
    named = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return named(between_sources(counts, totals), "pair").union(named(standing_out(counts, totals), "term"))


def audited_sources(spark: SparkSession, sources: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{sources}/documents.parquet"))
