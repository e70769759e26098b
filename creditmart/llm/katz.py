"""A Katz backoff language model of word pairs, and the scores it gives to texts.

P(w | h) is the Good-Turing discounted share of h's occurrences that w follows, if the pair
was seen in training. Else it is P(w) times a backoff weight of h, which makes the
probabilities after h add up to 1 exactly. A history whose pairs are all too frequent to be
discounted counts as seen once more, which leaves that share to other words. P(w) backs off in turn to one class of unknown words.

Counts lie in tables partitioned by key range. A block of texts asks them once for each of
its distinct words and word pairs, so neither a vocabulary nor a list of pairs is ever held whole.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import keyed, words

#: Pairs and words seen more often than this are not discounted.
TOP = 5
#: Hash of the token that ends every text, and precedes the first word.
END = np.uint64(0x1F83D9ABFB41BD6B)
_PAIR = np.uint64(1 << 63)
SCORES = "id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
#: Sums over the pairs of a history: what discounts take off their counts, and P(w) of their second words.
SUMS = np.dtype([("lost", "<f4"), ("words", "<f8")])
#: A pair shares its key with another one with a chance of at most 1 in 2 to this power.
KEY_BITS = 18


def cleared_bits(text_bytes: int) -> int:
    """How many low bits of a 63-bit key the pairs of so much text can do without; a word and the gap after it have two bytes at least."""
    return max(0, 63 - KEY_BITS - (text_bytes // 2).bit_length())


def left_over(sums: Mapping[str, np.ndarray] | np.ndarray) -> np.ndarray:
    """What discounts take off a history's count, over P(w) of all words never seen after it; negative, for a count of 1, if they take nothing."""
    free = np.maximum(1 - sums["words"], 1e-12)
    return np.where(sums["lost"] > 0, sums["lost"], -1.0) / free


def discounts(seen: np.ndarray) -> np.ndarray:
    """Factor for counts 0 to TOP from how many items were seen once, twice, ... TOP + 1 times.

    Good-Turing with Katz's normalisation. Where the numbers don't fit it, as in tiny or odd
    corpora, a fixed amount is taken off every count instead.
    """
    once, twice = float(seen[0]), float(seen[1])
    r = np.arange(1, TOP + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = (TOP + 1) * seen[TOP] / once
        factors = ((r + 1) * seen[1:] / (r * seen[:-1]) - rest) / (1 - rest)
    if not (np.isfinite(factors).all() and (factors > 0).all() and (factors < 1).all()):
        factors = 1 - (once + 1) / (once + 2 * twice + 2) / r
    return np.concatenate([[0], factors])


class Model:
    """Probabilities from totals: tokens, distinct words, words seen 1 to TOP + 1 times, pairs likewise."""

    def __init__(self, totals: list[int]) -> None:
        self.tokens, self.types = totals[0], totals[1]
        counts = np.array(totals[2:], float).reshape(2, TOP + 1)
        self.of_words, self.of_pairs = discounts(counts[0]), discounts(counts[1])
        kept = self.tokens - sum(r * n * (1 - d) for r, n, d in zip(range(1, TOP + 1), counts[0], self.of_words[1:]))
        self.unknown = max(1 - kept / self.tokens, 1e-12) if self.tokens else 1.0

    @staticmethod
    def less(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return counts * np.where(counts > TOP, 1.0, factors[np.minimum(counts, TOP)])

    def word(self, counts: np.ndarray) -> np.ndarray:
        """P(w) from the counts of words in training."""
        return np.where(counts > 0, self.less(counts, self.of_words) / max(self.tokens, 1), self.unknown)


class Tokens:
    """Tokens of a block of texts, their distinct words and pairs, and local counts in training.

    cleared: low bits of the pairs' keys that are left zero, so that keys take less room.
    """

    def __init__(self, table: pa.Table, cleared: int) -> None:
        hashes, _, _, offsets = words.word_spans(table["text"], lower=True)
        n = np.diff(offsets)
        self.ends = offsets[1:] + np.arange(len(n))
        tokens = np.insert(hashes, offsets[1:], END)
        before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
        self.text = np.repeat(np.arange(len(n)), n + 1)
        self.trained = np.asarray(table["trained"].combine_chunks().to_numpy(zero_copy_only=False), bool)
        self.words, first = words.grouped(tokens >> np.uint64(1))
        pairs = words.mix(before * np.uint64(3) ^ tokens) >> np.uint64(1 + cleared) << np.uint64(cleared)
        self.pairs, self.first_pair = words.grouped(pairs)
        self.history = np.concatenate([[self.words[self.ends[0]]], self.words[:-1]])
        word_keys = tokens[first] >> np.uint64(1)
        pair_keys = pairs[self.first_pair]
        self.keys, self.n_words = np.concatenate([word_keys, pair_keys | _PAIR]), len(word_keys)
        used = self.trained[self.text]
        self.counts = np.concatenate(
            [np.bincount(self.words[used], minlength=len(word_keys)), np.bincount(self.pairs[used], minlength=len(pair_keys))]
        )


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of each text under a model learnt from the rows for which train is true.

    docs: an integer id, a text and what train needs. Tokens are the words between ASCII white
    space, A-Z lower-cased, and one end of text; a null text has only the end.

    Returns one row for each row of docs: id_col, trained, n_tokens, n_known (tokens seen in
    training), train_tokens (all tokens of the training texts), base_score (word counts with 0.5
    added to each), and score. A null train counts as false. Without any training text, every
    token counts as unknown. An empty table gives an empty table.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("trained"))
    blocks, ranges = keyed.in_blocks(rows, "text")
    cleared = cleared_bits(ranges * keyed.BLOCK_BYTES)

    def ask_counts(table: pa.Table) -> pa.Table:
        t = Tokens(table, cleared)
        return keyed.ask(table["block"][0].as_py(), t.keys, t.counts.astype(np.uint32), ranges)

    def total(group: np.ndarray, size: int, counts: np.ndarray, _: np.ndarray) -> np.ndarray:
        """Four times the count in training, plus 2 if several blocks hold the item, plus 1 in the first that has it in training."""
        totals = np.bincount(group, counts, size).astype(np.uint64) << np.uint64(2)
        totals[np.bincount(group, minlength=size) > 1] |= np.uint64(2)
        used = np.flatnonzero(counts)
        owners = np.full(size, len(group))
        np.minimum.at(owners, group[used], used)
        out = totals[group]
        out[owners[owners < len(group)]] |= np.uint64(1)
        return out

    def spectrum(table: pa.Table) -> pa.Table:
        """Totals of one key range, as Model takes them."""
        keys, counts, _ = keyed.entries(table, np.uint32)
        group, first = words.grouped(keys)
        sums, pair = np.bincount(group, counts, len(first)).astype(np.int64), keys[first] >= _PAIR
        of = [np.bincount(np.minimum(x, TOP + 2), minlength=TOP + 3)[1 : TOP + 2] for x in (sums[~pair], sums[pair])]
        return pa.table({"totals": pa.array([[int(sums[~pair].sum()), int((sums[~pair] > 0).sum()), *of[0].tolist(), *of[1].tolist()]], pa.list_(pa.int64()))})

    def ask_histories(table: pa.Table, counts: pa.Table) -> pa.Table:
        """Sums over the pairs that each history was seen with, for histories that other blocks know too."""
        if not table.num_rows:
            return keyed.ask(0, np.empty(0, np.uint64), np.empty(0, SUMS), ranges)
        t, model, total, own, shared = known(table, counts)
        keys = t.keys[: t.n_words][shared] >> np.uint64(cleared) << np.uint64(cleared + 1)
        return keyed.ask(table["block"][0].as_py(), keys, own_sums(t, model, total, own)[shared], ranges)

    def known(table: pa.Table, counts: pa.Table) -> tuple[Tokens, Model, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, model, training count of each item, whether this block answers for it, and which words other blocks hold too."""
        t, found = Tokens(table, cleared), keyed.answered(counts, np.uint64)
        bit = lambda value: (found & np.uint64(value)) > 0
        return t, Model(counts["totals"][0].as_py()), (found >> np.uint64(2)).astype(np.int64), bit(1), bit(2)[: t.n_words]

    def own_sums(t: Tokens, model: Model, total: np.ndarray, own: np.ndarray) -> np.ndarray:
        """For each word as a history: what discounts take off the pairs this block answers for, and P(w) of their second words."""
        at = t.first_pair[own[t.n_words :]]
        history, n = t.history[at], t.n_words
        sums = np.empty(n, SUMS)
        pairs = total[n:][t.pairs[at]]
        sums["lost"] = np.bincount(history, pairs - model.less(pairs, model.of_pairs), n)
        sums["words"] = np.bincount(history, model.word(total[:n][t.words[at]]), n)
        return sums

    def add(group: np.ndarray, size: int, sums: np.ndarray, _: np.ndarray) -> np.ndarray:
        return left_over({name: np.bincount(group, sums[name], size) for name in SUMS.names})[group]

    def score(table: pa.Table, both: pa.Table) -> pa.Table:
        of_kind = lambda k: both.filter(pc.equal(both["kind"], k))
        t, model, total, own, shared = known(table, of_kind(0))
        n = t.n_words
        left = left_over(own_sums(t, model, total, own))
        left[shared] = keyed.answered(of_kind(1), np.float64)
        whole = np.maximum(total[:n], 1) + (left < 0)
        weight = np.where(total[:n] > 0, np.abs(left) / whole, 1.0)
        word, pair = total[:n][t.words], total[n:][t.pairs]
        chance = np.where(pair > 0, model.less(pair, model.of_pairs) / whole[t.history], weight[t.history] * model.word(word))
        base = np.log10((word + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
        per_text = lambda x: np.bincount(t.text, x, table.num_rows)
        columns = [table["id"], table["trained"], np.bincount(t.text), per_text(word > 0).astype(np.int64)]
        columns += [np.full(table.num_rows, model.tokens), per_text(base), per_text(np.log10(chance))]
        return pa.table(columns, names=["id", "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    asked = keyed.by_block(blocks).applyInArrow(ask_counts, keyed.ASKED)
    parts = asked.groupBy("range").applyInArrow(spectrum, "totals array<long>")
    totals = parts.agg(F.array(*[F.sum(F.col("totals")[i]) for i in range(2 * TOP + 4)]).alias("totals"))
    counts = keyed.answer(asked, np.uint32, total).withColumn("totals", totals.scalar())
    histories = keyed.by_block(blocks).cogroup(keyed.by_block(counts)).applyInArrow(ask_histories, keyed.ASKED)
    sums = keyed.answer(histories, SUMS, add)
    both = counts.withColumn("kind", F.lit(0)).unionByName(sums.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    out = keyed.by_block(blocks).cogroup(keyed.by_block(both)).applyInArrow(score, SCORES)
    return out.withColumnRenamed("id", id_col)


def text_scores(spark: SparkSession, sources: str) -> DataFrame:
    """Scores of all documents under a model of four fifths of them, chosen by a checksum of the id."""
    docs = spark.read.parquet(f"{sources}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
