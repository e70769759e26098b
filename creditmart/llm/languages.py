"""Language identification by the nearest of several centroids for each language.

A text becomes a vector of hashed character trigrams, weighted by how rare they are and brought to length
one. The labelled texts of a language are clustered into a few centroids, since one language can be
written in several ways. A text has the language of the centroid with the largest cosine; one that is
farther from it than nearly all texts of that cluster were is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditmart.llm.words import mix, text_bytes

#: Length of a vector, and bytes of text hashed at once.
SIZE, SLICE_BYTES = 1 << 13, 1 << 20
#: Centroids of a language, labelled texts of each that they are fitted on at most, the longest of these in bytes, and languages learnt at most, the commonest first.
CENTROIDS, LEARN_EACH, LEARN_BYTES, LANGUAGES = 4, 400, 20_000, 500
#: Share of a language's texts that a cluster holds at least; smaller ones are of mislabelled or odd texts and are left out.
LEAST_SHARE = 0.05
#: Standard deviations below a cluster's mean cosine at which a text is too far from it.
REJECT = 4.0
UNKNOWN = "und"


@dataclass(frozen=True)
class Model:
    """Weights of trigrams, unit centroids as rows, and the language and the least accepted cosine of each."""
    weights: np.ndarray
    centroids: np.ndarray
    langs: list[str]
    least: np.ndarray


def _byte_codes() -> np.ndarray:
    """Bytes as they are, but all ASCII characters other than letters as one space."""
    codes = np.arange(256, dtype=np.uint64)
    codes[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return codes


_CODES = _byte_codes()


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """One row of hashed trigram counts for each text; null and empty texts have none."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    counts = np.zeros((len(texts), SIZE), np.float32)
    for row, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        for at in range(begin, end, SLICE_BYTES):
            codes = np.concatenate([[32], _CODES[data[at : min(at + SLICE_BYTES + 1, end)]], [32]]).astype(np.uint64)
            grams = codes[:-2] << np.uint64(16) | codes[1:-1] << np.uint64(8) | codes[2:]
            grams = grams[(codes[1:-1] != 32) | ((codes[:-2] != 32) & (codes[2:] != 32))]
            counts[row] += np.bincount((mix(grams) & np.uint64(SIZE - 1)).astype(np.int64), minlength=SIZE)
    return counts


def vectors(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted trigram counts of each text, as rows of length one; a text without trigrams has a row of zeros."""
    out = np.sqrt(trigram_counts(texts)) * weights
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, count: int = CENTROIDS, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit rows, and the least cosine that each accepts. Starts from rows far from each other; small clusters are dropped."""
    centroids = rows[:1]
    while len(centroids) < min(count, len(rows)):
        centroids = np.vstack([centroids, rows[np.argmin((rows @ centroids.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        sums = np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    nearest = (rows @ centroids.T).argmax(axis=1)
    centroids = centroids[np.bincount(nearest, minlength=len(centroids)) >= LEAST_SHARE * len(rows)]
    cosines = rows @ centroids.T
    nearest = cosines.argmax(axis=1)
    own = [cosines[nearest == k, k] for k in range(len(centroids))]
    return centroids, np.array([max(c.mean() - REJECT * c.std(), 0.0) if len(c) else 0.0 for c in own])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def trigram_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weight of each hashed trigram from the number of texts that hold it, over the whole table."""

    def held(tables):
        total = np.zeros(SIZE + 1, np.int64)
        for table in tables:
            for at in range(0, len(table), 64):
                total[1:] += (trigram_counts(table.column(0).slice(at, 64)) > 0).sum(axis=0)
            total[0] += len(table)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at - 1), pa.array(total[at])], names=["gram", "n"])

    found = docs.select(text_col).mapInArrow(held, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SIZE + 1)
    counts[found["gram"].to_numpy() + 1] = found["n"].to_numpy()
    return np.log((1 + counts[0]) / (1 + counts[1:])).astype(np.float32) + np.float32(0.1)


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """A model from texts with a known language.

    The weights come from all of them. Centroids are fitted on up to LEARN_EACH texts of each language, chosen by a
    hash of id and text, none longer than LEARN_BYTES; rows without a language or without a letter are not learnt from.
    """
    usable = docs.where(F.col(lang_col).isNotNull() & has_letter(F.col(text_col)))
    weights = trigram_weights(usable, text_col)
    short = usable.where(F.octet_length(text_col) <= LEARN_BYTES).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("place"))
    sizes = short.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES)
    # About twice the wanted texts of each language pass by their hash alone, so few texts are moved.
    passing = F.pmod("place", F.lit(1 << 30)) * F.col("n") < (2 * LEARN_EACH) << 30
    order = Window.partitionBy("lang").orderBy("place", "text")
    sample = short.join(F.broadcast(sizes), "lang").where(passing).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LEARN_EACH)

    def fit(table: pa.Table) -> pa.Table:
        centroids, least = cluster(vectors(table["text"].combine_chunks(), weights))
        rows = [c.astype(np.float32).tobytes() for c in centroids]
        return pa.table({"lang": pa.repeat(table["lang"][0], len(rows)).cast(pa.string()), "centroid": pa.array(rows, pa.binary()), "least": pa.array(least.astype(float))})

    fitted = sample.select("lang", "text").groupBy("lang").applyInArrow(fit, "lang string, centroid binary, least double").orderBy("lang", "centroid").toArrow()
    centroids = np.frombuffer(b"".join(fitted["centroid"].to_pylist()), np.float32).reshape(-1, SIZE)
    return Model(weights, centroids, fitted["lang"].to_pylist(), fitted["least"].to_numpy())


def identify(docs: DataFrame, model: Model, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score", rejected_col: str = "rejected") -> DataFrame:
    """docs with the language of each whole text, its cosine with the nearest centroid, and whether that is too low to be trusted.

    Texts that are null or hold no letter get "und", a score of 0 and are rejected, and so do all texts if the model
    knows no language. Columns with these three names are replaced, others are kept.
    """

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        best, score = [], []
        for at in range(0, len(texts), 64):
            cosines = vectors(texts.slice(at, 64), model.weights) @ model.centroids.T
            best.append(cosines.argmax(axis=1))
            score.append(cosines.max(axis=1))
        best, score = np.concatenate(best), np.clip(np.concatenate(score).astype(float), 0, 1)
        lang = pa.array(model.langs, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([lang, pa.array(score), pa.array(score < model.least[best])], names=["lang", "score", "rejected"])

    found = F.when(has_letter(F.col(text_col)), nearest(text_col)) if model.langs else F.lit(None).cast("struct<lang:string,score:double,rejected:boolean>")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (lang_col, score_col, rejected_col)]
    read = lambda name, other: F.coalesce(F.col(f"_found.{name}"), F.lit(other))
    return docs.select(*kept, found.alias("_found")).withColumns({lang_col: read("lang", UNKNOWN), score_col: read("score", 0.0), rejected_col: read("rejected", True)}).drop("_found")


def document_languages(spark: SparkSession, sources: str) -> DataFrame:
    """Language of every document; a third of the documents, chosen by a checksum of the id, is never learnt from."""
    docs = spark.read.parquet(f"{sources}/documents.parquet")
    docs = docs.select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"))
    model = learn(docs.where("NOT held_out"))
    return identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")
