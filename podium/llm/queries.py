"""Ready jobs over a folder of corpus tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import alignment, decontamination, language_id, merkle, mixing, ngram_join, packing, quality, secret_scan, tokens, toxicity


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into as few 2048-token sequences as possible."""
    return packing.pack(packing.token_pieces(_documents(spark, root), _tokenizer(), capacity=2048), capacity=2048)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per document, and whether they exceed a 512-token context."""
    counts = tokens.token_counts(_documents(spark, root), _tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 % alike."""
    return ngram_join.similar_texts(_documents(spark, root), words=4, percent=85)


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts of the base kinds, their digest and all spans."""
    found = secret_scan.find_secrets(_documents(spark, root))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *map(count, base), F.sha2(joined(base_spans), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    samples = language_id.labelled_samples(docs.filter(~held_out))
    return language_id.identify_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_rules(_documents(spark, root)).drop("clean_text")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = _documents(spark, root).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train_on_labels(docs, labels.filter(~held_out), "toxic")
    return toxicity.toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_with_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that a benchmark item holds too, ten or more in a row, and a digest of the items."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = decontamination.contamination(_documents(spark, root), items)
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    n_items = F.size("items").cast("long").alias("n_items")
    return found.select("doc_id", "n_words", "n_hit", n_items, digest, (F.col("n_hit") > 0).alias("contaminated"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A proof for every document, tried on a copy in which some have a wrong length.

    Every document whose id has a checksum divisible by seven claims one character
    more than it has, so its proof must fail; all others must be verified.
    """
    docs = _documents(spark, root)
    leaf = lambda n_chars: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(tampered, leaf(F.col("n_chars") + 1)).alias("changed"))
    rows = rows.withColumn("claim", F.coalesce("changed", "leaf"))
    proven = merkle.manifest(rows, tree="lang", leaf="leaf", claim="claim")
    siblings = F.array_join(F.transform("proof", lambda s: F.substring(s, 2, 64)), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = alignment.align(_documents(spark, root), _tokenizer(), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.score_links(aligned.withColumn("groups", digest)).withColumnRenamed("groups", "groups_sha256")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every use of a document in the flattest mix of sources that repeats none more than four times."""
    docs = _documents(spark, root).select("doc_id", "source", "text")
    return mixing.mixed(docs, most_repeats=4.0).select("doc_id", "source", "copy", "mix_order")
