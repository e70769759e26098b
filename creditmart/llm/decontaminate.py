"""Search for short test items inside long documents, by MinHash containment, with built-in functions only.

Items fall into classes by size. For each class, documents are cut into overlapping windows
twice as long as its largest items, so that an item is a fair part of some window however long the
document is. A window keeps its smallest distinct shingle hashes; an item that a window contains shares its own
smallest hashes with these. Documents met this way are compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.columns import let
from creditmart.llm.links import keep, small_side

#: Smallest hashes that a window keeps, and those of an item that are looked up. An item fills at least a
#: quarter of its window, so one of its hashes is missed with a chance of 0.75 ** 20, or 0.3%.
WINDOW_HASHES, ITEM_HASHES = 20, 6


def word_list(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def shingles(words: Column, size: int, make) -> Column:
    """make(run) for every run of `size` words; none for shorter texts."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: make(F.slice(words, i, F.lit(size))))


def contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text", size: int = 5, least: float = 0.8
) -> DataFrame:
    """Pairs of a document and a test item of whose distinct word shingles it holds a share of `least` or more.

    Returns id_col, item_id, n_shingles (of the item) and containment, one row a pair; documents
    without a pair are absent. Null texts, and items of fewer than `size` words, match nothing. Rows
    that repeat an id count as one document. Empty tables give an empty table.
    """
    tests = items.select(F.col(item_id).alias("item"), word_list(F.col(item_text)).alias("words"))
    tests = tests.withColumn("grams", F.array_distinct(shingles(F.col("words"), size, lambda run: F.array_join(run, " ")))).where("size(grams) > 0")
    tests = keep(tests.withColumn("class", F.ceil(F.log2(F.size("grams"))).cast("int")).select("item", "grams", "class"), "items")
    classes = [r[0] for r in tests.select("class").distinct().orderBy("class").collect()]
    hashes = F.array_sort(F.transform("grams", lambda g: F.xxhash64(g)))
    asked = tests.select("item", "class", F.explode(F.slice(hashes, 1, ITEM_HASHES)).alias("hash"))

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    hashes_of = lambda text: let(word_list(text), lambda words: shingles(words, size, lambda run: F.xxhash64(F.array_join(run, " "))))

    def smallest(hashes: Column, step: int) -> Column:
        """The smallest distinct hashes of all windows of 2 * step shingles, each of which begins step after the last."""
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(step))
        windows = F.transform(starts, lambda i: F.slice(F.sort_array(F.array_distinct(F.slice(hashes, i, F.lit(2 * step)))), 1, WINDOW_HASHES))
        return F.array_distinct(F.flatten(windows))

    none = F.array().cast("array<struct<class:int,hashes:array<bigint>>>")
    by_class = lambda hashes: F.array(*[F.struct(F.lit(c).alias("class"), smallest(hashes, 2**c).alias("hashes")) for c in classes]) if classes else none
    kept = texts.select("doc", F.explode_outer(let(hashes_of(F.col("text")), by_class)).alias("w")).select("doc", "w.class", F.explode_outer("w.hashes").alias("hash"))
    met = keep(kept.join(small_side(asked), ["class", "hash"]).select("doc", "item").distinct(), "met")

    pairs = met.join(small_side(tests.select("item", "grams")), "item").groupBy("doc").agg(F.collect_list(F.struct("item", "grams")).alias("tests"))
    found = texts.join(small_side(pairs), "doc")
    own = let(word_list(F.col("text")), lambda words: F.array_distinct(shingles(words, size, lambda run: F.array_join(run, " "))))
    share = lambda grams, t: F.struct(t["item"].alias("item"), F.size(t.grams).cast("long").alias("n"), (F.size(F.array_intersect(grams, t.grams)) / F.size(t.grams)).alias("share"))
    shared = let(own, lambda grams: F.transform("tests", lambda t: share(grams, t)))
    found = found.select("doc", F.explode_outer(F.filter(shared, lambda s: s.share >= least)).alias("s")).where("s IS NOT NULL")
    found = found.groupBy("doc", "s.item").agg(F.max("s.n").alias("n"), F.max("s.share").alias("share"))
    return found.select(F.col("doc").alias(id_col), F.col("item").alias(item_id), F.col("n").alias("n_shingles"), F.col("share").alias("containment"))


def leaked_items(spark: SparkSession, sources: str) -> DataFrame:
    """Documents that contain an item of the benchmark table."""
    read = lambda name: spark.read.parquet(f"{sources}/{name}.parquet")
    return contaminated(read("documents"), read("benchmark"))
