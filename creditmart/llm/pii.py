"""Personal data in texts, and the terms that give it away.

Addresses, numbers and cards are found by pattern. Other words may still reveal whom a text is about, if
they stand in the texts of one protected value and hardly anywhere else. How strongly a term reveals a value is
the share of the value's information that it discloses: their pointwise mutual information over the texts of the
corpus, divided by the information content of the value. Terms beyond a threshold are masked too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.links import keep, small_side
from creditmart.llm.words import by_slices

KINDS = ("email", "ip", "card", "phone", "term")
EMAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: An address can begin only where a run of digits begins, and takes each run whole; so long runs are passed once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SPAN = "struct<kind:string,start:int,end:int,value:string>"

#: Words on either side of a value that count as its context.
NEAR = 5
#: In how many texts with distinct contexts of a value a term has to stand, and the share of the value's information it has to disclose.
LEAST_CONTEXTS, THRESHOLD = 3, 0.8


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses. Each @ is tried with all that may precede it, so prose costs nothing."""
    after, at = 0, text.find("@")
    while at >= 0:
        if domain := EMAIL.match(text, at):
            start = at
            while start > after and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
                start -= 1
            if start < at:
                yield start, domain.end()
                after = domain.end()
        at = text.find("@", max(at + 1, after))


def protected(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of all personal data in a text, by kind and place."""
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(kind, a, b, text[a:b]) for kind, a, b in found]


def find_spans(docs: DataFrame, text_col: str, spans_col: str) -> DataFrame:
    """docs with the spans of personal data of each text, an empty array for null texts."""

    @F.arrow_udf(f"array<{SPAN}>")
    @by_slices
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
        rows = [[dict(zip(("kind", "start", "end", "value"), s)) for s in protected(t.as_py() or "")] for t in texts]
        return pa.array(rows, kind)

    # Spark would repeat a deterministic function for every later use of its column, each time in a Python worker of its own.
    found = spans.asNondeterministic()(text_col)
    return docs.withColumn(spans_col, F.when(F.col(text_col).rlike("[0-9@]"), found).otherwise(F.array().cast(f"array<{SPAN}>")))


def words_of(text: Column) -> Column:
    """Distinct lower-case runs of letters, digits and underscores, as the pattern of word characters finds them."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}_]+"))


def revealing_terms(found: DataFrame, docs: DataFrame, least_contexts: int = LEAST_CONTEXTS, threshold: float = THRESHOLD) -> DataFrame:
    """(term, value) of words that disclose a protected value.

    found: (text, spans) of the texts that hold personal data. docs: (text) of the whole corpus. Terms and values
    are weighed by the number of texts that hold the one, the other, or both anywhere. As evidence, texts whose
    contexts of the value are equal word for word, as in copies, count once. Words of fewer than three letters, those
    with digits or signs in them, and parts of personal data are no terms.
    """

    @F.arrow_udf("struct<rest:string,values:array<struct<value:string,contexts:array<string>>>>")
    @by_slices
    def apart(texts: pa.Array, spans: pa.Array) -> pa.Array:
        """The text with an underscore for all personal data, and the contexts of each value."""
        rows = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist()):
            near, rest, at = {}, [], 0
            for s in sorted(own, key=lambda s: s["start"]):
                before = text[max(0, s["start"] - 40 * NEAR) : s["start"]].lower().split()[-NEAR:]
                after = text[s["end"] : s["end"] + 40 * NEAR].lower().split()[:NEAR]
                near.setdefault(s["value"], set()).add(" ".join([*before, "_", *after]))
                rest += [text[at : s["start"]], "_"]
                at = max(at, s["end"])
            rows.append({"rest": "".join(rest) + text[at:], "values": [{"value": v, "contexts": sorted(c)} for v, c in near.items()]})
        value = pa.struct([("value", pa.string()), ("contexts", pa.list_(pa.string()))])
        return pa.array(rows, pa.struct([("rest", pa.string()), ("values", pa.list_(value))]))

    total = docs.count()
    parts = found.select("text", apart.asNondeterministic()("text", "spans").alias("p")).select("text", "p.rest", "p.values")
    value = ("v.value", F.xxhash64("v.contexts").alias("context"))
    values = parts.select(F.explode("values").alias("v")).select(*value).groupBy("value").agg(F.count("*").alias("holders"), F.count_distinct("context").alias("contexts"))
    values = keep(values.where((F.col("contexts") >= least_contexts) & (F.col("holders") < total)).select("value", "holders"), "values")
    held = parts.select(words_of(F.col("rest")).alias("words"), F.explode("values").alias("v")).select("words", *value).join(small_side(values.select("value")), "value")
    together = held.select("value", "context", F.explode("words").alias("term")).where(F.col("term").rlike(r"^\p{L}{3,}$"))
    together = together.groupBy("value", "term", "context").agg(F.count("*").alias("n")).groupBy("value", "term").agg(F.sum("n").alias("both"), F.count("*").alias("contexts"))
    together = keep(together.where(F.col("contexts") >= least_contexts).select("value", "term", "both"), "together")

    words = docs.select(F.explode(words_of(F.col("text"))).alias("term"), F.lit(1).alias("n"))
    inside = parts.select(F.explode(F.array_except(words_of(F.col("text")), words_of(F.col("rest")))).alias("term"), F.lit(-1).alias("n"))
    spread = words.union(inside).join(small_side(together.select("term").distinct()), "term").groupBy("term").agg(F.sum("n").alias("texts"))
    shares = together.join(spread, "term").join(values, "value")
    mutual = F.log(F.col("both") * total / (F.col("texts") * F.col("holders")))
    return shares.where(mutual >= threshold * F.log(total / F.col("holders"))).select("term", "value")


def sanitise(docs: DataFrame, text_col: str = "text", spans_col: str = "spans", clean_col: str = "clean") -> DataFrame:
    """docs with the spans of personal data and revealing terms, and the text with both replaced by their kind.

    Spans are (kind, start, end, value) in code points, end exclusive, ordered by kind (email, ip, card, phone,
    term) and start. A term is masked in every text that holds it, outside the spans of other personal data.
    A null text has no spans and stays null; an empty table stays empty. Other columns stay.
    """
    spotted = find_spans(docs.drop(spans_col, clean_col), text_col, spans_col)
    found = keep(spotted.where(F.size(spans_col) > 0).select(F.col(text_col).alias("text"), F.col(spans_col).alias("spans")), "found")
    terms = keep(revealing_terms(found, docs.select(F.col(text_col).alias("text"))).select("term").distinct(), "terms")
    words = docs.select(F.xxhash64(text_col).alias("_key"), F.explode(words_of(F.col(text_col))).alias("term"))
    telling = keep(words.join(small_side(terms), "term").groupBy("_key").agg(F.collect_set("term").alias("_terms")), "telling")

    @F.arrow_udf(f"struct<spans:array<{SPAN}>,clean:string>")
    @by_slices
    def masked(texts: pa.Array, terms: pa.Array) -> pa.Array:
        rows = []
        for text, words in zip(texts.fill_null("").to_pylist(), terms.to_pylist()):
            own = [dict(zip(("kind", "start", "end", "value"), s)) for s in protected(text)]
            if words:
                taken = [(s["start"], s["end"]) for s in own]
                telling_words = set(words)
                places = [m.span() for m in re.finditer(r"\w+", text) if m[0].lower() in telling_words]
                own = own + [{"kind": "term", "start": a, "end": b, "value": text[a:b]} for a, b in places if not any(a < y and x < b for x, y in taken)]
            parts, at = [], 0
            for s in sorted(own, key=lambda s: (s["start"], -s["end"])):
                if s["end"] > at:
                    parts += [text[at : max(at, s["start"])], f"[{s['kind']}]" if s["start"] >= at else ""]
                    at = s["end"]
            rows.append({"spans": own, "clean": "".join(parts) + text[at:]})
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])
        return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("clean", pa.string())]))

    # Personal data is found again here, so that each task of this pass needs one Python worker and not two.
    keyed = docs.drop(spans_col, clean_col).withColumn("_key", F.when(F.col(text_col).isNotNull(), F.xxhash64(text_col)))
    joined = keyed.join(small_side(telling), "_key", "left").drop("_key")
    done = joined.withColumn("_done", F.when(F.col(text_col).rlike("[0-9@]") | F.col("_terms").isNotNull(), masked(text_col, "_terms")))
    result = {spans_col: F.coalesce("_done.spans", F.array().cast(f"array<{SPAN}>")), clean_col: F.coalesce("_done.clean", text_col)}
    return done.withColumns(result).drop("_done", "_terms")


def personal_data(spark: SparkSession, sources: str) -> DataFrame:
    """Numbers and places of personal data in every document, revealing terms included."""
    docs = sanitise(spark.read.parquet(f"{sources}/documents.parquet").select("doc_id", "text"))
    of = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return docs.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(written(of(*KINDS[:4])), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
