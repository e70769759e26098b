"""A toxicity score from subword embeddings, averaged over short segments and trained with a linear softmax.

A word's vector is the sum of those of its character n-grams and of the whole word, so a misspelt
word still resembles the right one. Each segment of a few words has the mean of its vectors; the classes'
logits of a text are a soft maximum over its segments, since one insult is enough in a long text.
Embeddings and output weights are trained together by gradient descent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import words

#: Size of the hashed vocabulary of n-grams, length of a vector, and words in a segment.
BUCKETS, SIZE, SEGMENT = 1 << 17, 4, 8
NGRAMS = (3, 4, 5)
#: Labelled texts of each class to learn from at most, and the longest text used for that, in bytes.
LEARN_EACH, LEARN_BYTES = 1500, 20_000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of all texts, where each segment's begin, and the text of each segment. A text without words has no segment."""
    texts = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n")
    hashes, begin, end, offsets = words.word_spans(texts, lower=True)
    data, _ = words.text_bytes(texts)
    letters = np.concatenate([[0], words._byte_values(True)[data] >> np.uint64(32)]).astype(np.uint32)
    n = np.diff(offsets)
    segments = -(-n // SEGMENT)
    first_segment = np.cumsum(segments) - segments
    segment = np.repeat(first_segment - 0, n) + (np.arange(len(hashes)) - np.repeat(offsets[:-1], n)) // SEGMENT
    found, place = [(hashes & np.uint64(BUCKETS - 1)).astype(np.int32)], [segment]
    for size in NGRAMS:
        count = np.maximum(end - begin + 3 - size, 0)
        at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        code = np.zeros(len(at), np.uint32)
        for i in range(size):
            code = (code ^ letters[at + i]) * np.uint32(0x9E3779B1)
        found.append(((code ^ (code >> np.uint32(15))) & np.uint32(BUCKETS - 1)).astype(np.int32))
        place.append(np.repeat(segment, count))
    total = int(segments.sum())
    place = np.concatenate(place)
    order = np.argsort(place, kind="stable")
    starts = np.searchsorted(place[order], np.arange(total + 1))
    return np.concatenate(found)[order], starts, np.repeat(np.arange(len(n)), segments)


def in_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """features() of many texts, worked out for a few at a time to bound the memory in between."""
    ids, starts, text, at = [], [np.zeros(1, np.int64)], [], 0
    for first, some in words.slices(texts):
        part = features(some)
        ids.append(part[0])
        starts.append(part[1][1:] + at)
        text.append(part[2] + first)
        at += len(part[0])
    return np.concatenate(ids), np.concatenate(starts), np.concatenate(text)


def soft_maximum(logits: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text the log of the summed exponentials of its segments, and each segment's share in it; 0 for no segment."""
    top = np.full(size, -np.inf)
    np.maximum.at(top, text, logits)
    top[np.isinf(top)] = 0
    parts = np.exp(logits - top[text])
    sums = np.bincount(text, parts, size)
    return np.where(sums > 0, top + np.log(np.maximum(sums, 1e-300)), 0.0), parts / sums[text]


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 16, batch: int = 100, rate: float = 0.02) -> tuple[np.ndarray, float]:
    """Weight of every feature for the toxic class against the other, and the bias, from embeddings and softmax trained together."""
    random = np.random.default_rng(7)
    shuffled = random.permutation(len(toxic))
    toxic = toxic[shuffled].astype(float)
    ids, starts, text = in_parts(texts.take(pa.array(shuffled)))
    params = [random.normal(0, 0.1, (SIZE, BUCKETS)), random.normal(0, 0.5, (2, SIZE)), np.array([1.0, -1.0])]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    firsts = range(0, len(toxic), batch)
    for step in range(1, rounds * len(firsts) + 1):
        at = firsts[step % len(firsts)]
        wanted = toxic[at : at + batch]
        a, b = np.searchsorted(text, [at, at + batch])
        here, cuts, owner_text = ids[starts[a] : starts[b]], starts[a : b + 1] - starts[a], text[a:b] - at
        sizes = np.maximum(np.diff(cuts), 1)
        owner = np.repeat(np.arange(b - a), np.diff(cuts))
        table, out, bias = params
        difference = out[1] - out[0]
        mean = np.stack([np.bincount(owner, row[here], b - a) for row in table]) / sizes
        logit, share = soft_maximum(difference @ mean, owner_text, len(wanted))
        error = (1 / (1 + np.exp(-np.clip(logit + bias[1] - bias[0], -50, 50))) - wanted) / len(wanted)
        by_segment = error[owner_text] * share
        by_feature = np.bincount(here, (by_segment / sizes)[owner], BUCKETS)
        out_step = mean @ by_segment
        steps = [np.outer(difference, by_feature), np.stack([-out_step, out_step]), np.array([-error.sum(), error.sum()])]
        now = rate * (1 - step / (rounds * len(firsts) + 1))
        for p, g, (m, v) in zip(params, steps, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    table, out, bias = params
    return ((out[1] - out[0]) @ table).astype(np.float32), float(bias[1] - bias[0])


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> tuple[np.ndarray, float]:
    """A model from up to LEARN_EACH labelled texts of each class, chosen by a hash of the id.

    Rows without a label or a text, and texts beyond LEARN_BYTES, are not learnt from. Without any labelled text,
    the model gives every text the same score.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("_label")).dropDuplicates([id_col])
    texts = docs.where(F.octet_length(text_col).between(1, LEARN_BYTES)).select(id_col, F.col(text_col).alias("_text"))
    # Ids are chosen first, so that only the chosen texts leave their tasks.
    labelled = texts.select(id_col).distinct().join(usable, id_col)
    chosen = lambda value: labelled.where(F.col("_label") == value).orderBy(F.xxhash64(id_col), id_col).limit(LEARN_EACH)
    found = texts.join(F.broadcast(chosen(0).union(chosen(1))), id_col)
    pick = lambda value: found.where(F.col("_label") == value).orderBy(F.xxhash64(id_col), "_text").limit(LEARN_EACH)
    rows = pick(0).union(pick(1)).select("_text", "_label").toArrow()
    if not rows.num_rows:
        return np.zeros(BUCKETS, np.float32), 0.0
    return train(rows["_text"].combine_chunks(), rows["_label"].to_numpy())


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", score_col: str = "score") -> DataFrame:
    """docs with a score from 0 to 1 for each whole text; null and empty texts get the score of a text without features."""
    weights, bias = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in words.slices(texts):
            ids, starts, text = features(part)
            sums = np.concatenate([[0.0], np.cumsum(weights[ids], dtype=np.float64)])
            margin = (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(np.diff(starts), 1)
            out.append(1 / (1 + np.exp(-np.clip(soft_maximum(margin, text, len(part))[0] + bias, -50, 50))))
        words.release_memory()
        return pa.array(np.concatenate(out) if out else np.empty(0))

    return docs.withColumn(score_col, score(text_col))


def toxicity_scores(spark: SparkSession, sources: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, chosen by a checksum of the id, is never learnt from."""
    docs = spark.read.parquet(f"{sources}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = learn(docs.where("NOT held_out"), spark.read.parquet(f"{sources}/labels.parquet"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
