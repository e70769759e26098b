"""Detection of licence statements in texts by ordered signature rules, with built-in functions only."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.license_rules import CERTAINTY, PHRASES, rules

RULE = "array<struct<label:string,keywords:array<string>,priority:int,pattern:string>>"


def as_literal(found: list[tuple[str, str, int, str]]) -> Column:
    rows = [{"label": label, "keywords": keywords.split(), "priority": priority, "pattern": pattern} for label, keywords, priority, pattern in found]
    return F.from_json(F.lit(json.dumps(rows)), RULE)


def places(words: Column, rule: Column) -> Column:
    """Where a rule's pattern matches: its label, priority, first word and the word after its last.

    words: lower-case words with one space before, between and after them.
    """
    pattern = F.concat(F.lit("(?<= )(?:"), rule.pattern, F.lit(")(?= )"))
    spaces = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" ")))
    parts = F.zip_with(F.split(words, pattern), F.regexp_extract_all(words, pattern, F.lit(0)), lambda gap, hit: F.struct(spaces(gap).alias("gap"), spaces(hit).alias("hit"), hit.isNotNull().alias("any")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,priority:int,label:string>>").alias("all"))

    def add(state: Column, part: Column) -> Column:
        first = state["at"] + part.gap - 1
        place = F.struct(first.alias("start"), (first + part.hit + 1).alias("end"), rule.priority.alias("priority"), rule.label.alias("label"))
        return F.struct((state["at"] + part.gap + part.hit).alias("at"), F.concat(state["all"], F.array(place)).alias("all"))

    return F.aggregate(F.filter(parts, lambda p: p["any"]), start, add, lambda s: s["all"])


def uncovered(found: Column) -> Column:
    """The detections that lie in no other of the same or a higher priority; of equal ones the first stays."""
    order = lambda a, b: F.when(a.start != b.start, a.start - b.start).when(a.end != b.end, b.end - a.end).otherwise(b.priority - a.priority)
    start = F.struct(F.array(*[F.lit(-1)] * len(CERTAINTY)).alias("reach"), F.slice(found, 1, 0).alias("kept"))

    def add(state: Column, d: Column) -> Column:
        inside = F.exists(F.slice(state.reach, d.priority + 1, F.lit(len(CERTAINTY))), lambda end: end >= d.end)
        reach = F.transform(state.reach, lambda end, i: F.when(i == d.priority, F.greatest(end, d.end)).otherwise(end))
        return F.struct(reach.alias("reach"), F.when(inside, state.kept).otherwise(F.concat(state.kept, F.array(d))).alias("kept"))

    return F.aggregate(F.array_sort(found, order), start, add, lambda s: s.kept)


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with the licence statements of each text.

    Adds n_words, phrases (every place of the fixed phrases) and detections (places found by the
    rules and not covered by a better one), both arrays of (start, end, priority, label) in
    words, end exclusive. Words are runs of ASCII letters and digits and of all other characters beyond
    ASCII, in lower case. Null and empty texts have no words and empty arrays. Columns of these names
    are replaced, all others stay.
    """
    known = rules()
    keywords = sorted({word for r in [*known, *PHRASES] for word in r[1].split()})
    between = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(text_col, F.lit(""))), between, " ")), F.lit(" "))
    out = docs.drop("n_words", "phrases", "detections").withColumn("_words", spaced)
    out = out.withColumn("_list", F.filter(F.split("_words", " "), lambda w: w != ""))
    out = out.withColumn("n_words", F.size("_list").cast("long")).withColumn("_present", F.array_intersect("_list", F.array(*map(F.lit, keywords)))).drop("_list")

    def detect(of: Column) -> Column:
        gated = F.filter(of, lambda r: F.arrays_overlap("_present", r.keywords))
        return F.flatten(F.transform(gated, lambda r: places(F.col("_words"), r)))

    none = F.array().cast("array<struct<start:int,end:int,priority:int,label:string>>")
    some = F.size("_present") > 0
    out = out.withColumn("phrases", F.when(some, detect(as_literal([(a, k, 0, p) for a, k, p in PHRASES]))).otherwise(none))
    out = out.withColumn("_found", F.when(some, detect(as_literal(known))).otherwise(none))
    return out.withColumn("detections", F.when(F.size("_found") > 0, uncovered(F.col("_found"))).otherwise(none)).drop("_words", "_present", "_found")


def license_labels(spark: SparkSession, sources: str) -> DataFrame:
    """Licence phrases and labels of every document, and how certain the best detection is."""
    docs = scan_licenses(spark.read.parquet(f"{sources}/documents.parquet").select("doc_id", "text"))
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(of)), ",")
    starts = F.col("phrases.start")
    certainty = F.transform("detections", lambda d: F.get(F.array(*map(F.lit, CERTAINTY)), d.priority))
    return docs.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "detections.label")).alias("labels"),
        F.greatest(F.coalesce(F.array_max(certainty), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
