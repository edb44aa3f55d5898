"""Prepare the document corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before
it kept. All but the last return documents; the last one their pieces packed into
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.exact_copies import drop_exact_copies
from tickstream.llm.jaccard_join import drop_near_copies
from tickstream.llm.mixing import in_training_order, mix
from tickstream.llm.packing import pack_in_order
from tickstream.llm.queries import TOXIC, documents, tokenizer_file, toxicity_chain
from tickstream.llm.toxicity import score_toxicity
from tickstream.session import new_run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    scored = score_toxicity(docs, toxicity_chain(spark, tables_dir))
    return scored.where(F.col("p_toxic") < TOXIC).select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix of sources takes them."""
    return in_training_order(mix(docs))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences, which follow the order of the files of ``docs``."""
    return pack_in_order(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing the result of each to the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
