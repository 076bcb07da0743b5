"""Turn raw documents into packed training sequences.

``run(spark, sf_dir)`` takes the ``documents`` table of a folder through all
stages. Each stage's result is stored as Parquet under ``spark.checkpoint.dir``
and read again as the next one's input, so a lost executor never costs more than
the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import mixing, ngram_join, packing, quality, secret_scan
from podium.session import materialize


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menu and boilerplate lines, and the documents that fail the quality rules."""
    return quality.clean_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Documents without an id cannot be told apart and stay; of rows that repeat
    an id, all stay or go.
    """
    groups = ngram_join.similar_texts(docs, words=5, percent=80)
    copies = materialize(groups.filter("doc_id != component_id").select("doc_id").distinct(), "near_copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a placeholder."""
    found = docs.withColumn("_spans", secret_scan.secret_spans(F.col("text")))
    found = found.withColumn("text", secret_scan.masked(F.col("text"), F.col("_spans"))).drop("_spans")
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use small sources up to four times, so that the large ones weigh less; no document is lost."""
    return mixing.mixed(docs, most_repeats=4.0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer, capacity=2048), capacity=2048)


STAGES = [
    ("quality rules", clean),
    ("near copies", drop_near_copies),
    ("secret scans", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of the remaining documents lies in the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
