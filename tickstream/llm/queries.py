"""The corpus jobs with production settings, over a folder of Parquet tables.

Each takes ``(spark, tables_dir)`` and covers its whole table. ``TOKENIZER_DIR``
names the folder of tokenizer files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import personal_data
from tickstream.llm.chat import conversation_digests, format_conversations
from tickstream.llm.close_vectors import link_close_vectors
from tickstream.llm.exact_copies import mark_exact_copies
from tickstream.llm.jaccard_join import near_copy_components
from tickstream.llm.mixing import mix
from tickstream.llm.packing import pack_documents
from tickstream.llm.pieces import decode_pieces, encode_pieces
from tickstream.llm.secret_scan import find_secrets
from tickstream.llm.source_divergence import audit_sources
from tickstream.llm.toxicity import Link, score_toxicity, train_on
from tickstream.llm.whitening import whiten

# In the order of prediction: text of low quality tells something about toxicity.
CATEGORIES = ("junk", "toxic")
TOXIC = 0.5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def toxicity_chain(spark: SparkSession, tables_dir: str) -> Sequence[Link]:
    """The chain fitted to the labelled documents."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return train_on(documents(spark, tables_dir), labels, CATEGORIES)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's category probabilities and whether it is rejected as toxic."""
    scored = score_toxicity(documents(spark, tables_dir).select("doc_id", "text"), toxicity_chain(spark, tables_dir))
    return scored.drop("text").withColumn("toxic", F.col("p_toxic") >= TOXIC)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns, loss text and length of each."""
    return conversation_digests(format_conversations(turns, tokenizer_file("byte_bpe_50k.json")))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the plain kinds."""
    found = personal_data.find_personal_data(documents(spark, tables_dir))
    plain = 4  # email, ip, card and phone

    def count(number: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == number)).cast("long")

    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind.name}") for i, kind in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.span_text(F.col("found"), plain), 256).alias("base_sha256"),
        personal_data.span_text(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s["score"]).alias("scores"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each text stays."""
    return mark_exact_copies(documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return find_secrets(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, and where."""
    return mix(documents(spark, tables_dir).select("doc_id", "text", "source")).select("doc_id", "mix.*")


def close_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of nearly equal vectors."""
    return link_close_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 per cent or more."""
    return near_copy_components(documents(spark, tables_dir))


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of SentencePiece ids, with digests of the ids and of the text decoded from them."""
    model_file = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(documents(spark, tables_dir).select("doc_id", "text"), model_file).drop("text")
    return decode_pieces(encoded, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place on the four largest components, in standard deviations."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, pair by pair, and in which words most."""
    return audit_sources(documents(spark, tables_dir).select("text", "lang", "source"))
