"""From raw documents to clean token-ready texts, in stages that each keep the columns of the table.

Every stage is a function of (spark, docs, sources): docs is what the stage before has kept, sources
the folder of the source tables. run() writes each stage's rows to the cluster's shared folder, so a
stage that fails is repeated from there and not from the start.

Stages set how many rows the session sends to a Python worker at once, since whole texts are long.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import bpe, decontaminate, jaccard, pii, toxicity
from creditmart.llm.links import keep, small_side

#: Rows that a Python worker gets at once. An executor holds several copies of them on their way.
BATCH_ROWS = 500


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage, in a session whose Arrow batches hold BATCH_ROWS rows at most. The setting stays, as the rows are worked out later."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sources: str) -> DataFrame:
        setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
        now = int(spark.conf.get(setting))
        spark.conf.set(setting, str(min(now, BATCH_ROWS) if now > 0 else BATCH_ROWS))
        return stage(spark, docs, sources)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sources: str) -> DataFrame:
    """Documents that a classifier trained on the labels does not call toxic."""
    model = toxicity.learn(docs, spark.read.parquet(f"{sources}/labels.parquet"))
    return toxicity.score_toxicity(docs, model, score_col="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sources: str) -> DataFrame:
    """The first document of every group with a similarity of 0.8 or more on runs of five words.

    Of rows that repeat an id one is kept. Rows without an id and texts without words stay.
    """
    groups = jaccard.near_copies(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    kept = docs.join(small_side(copies), "doc_id", "left_anti")
    repeated = groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    once = kept.join(small_side(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(small_side(repeated), "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sources: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = decontaminate.contaminated(docs, spark.read.parquet(f"{sources}/benchmark.parquet"))
    return docs.join(small_side(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


@in_small_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, sources: str) -> DataFrame:
    """All documents, with personal data and the words that disclose it replaced by their kind; n_chars follows the text."""
    masked = pii.sanitise(docs, spans_col="_spans", clean_col="_clean")
    return masked.withColumns({"text": F.col("_clean"), "n_chars": F.length("_clean").cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


@in_small_batches
def tokenise(spark: SparkSession, docs: DataFrame, sources: str) -> DataFrame:
    """All documents with their token ids and the text decoded from them; a null text stays null and has no tokens."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = bpe.decode(bpe.encode(docs, ranks, ids_col="token_ids"), ranks, ids_col="token_ids", bytes_col="_bytes")
    return tokens.withColumn("text", F.when(F.col("text").isNotNull(), F.decode("_bytes", "UTF-8"))).drop("_bytes")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sources: str) -> DataFrame:
    """All stages in turn, from the table of documents to their tokens."""
    docs = spark.read.parquet(f"{sources}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sources), name.replace(" ", "_"))
    return docs
