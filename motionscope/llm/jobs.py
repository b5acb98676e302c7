"""Jobs over the text, chat and embedding tables of a data folder; each returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionscope.llm import (alignment, backoff, collocations, decontaminate, line_chunks, passages, pieces,
                             repeated_strings, secrets, shingles, toxicity, vectors)
from motionscope.llm.tables import in_split, read


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fifth."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").where(~in_split("doc_id", 5))
    model = toxicity.fit_toxicity(docs, labels)
    return (toxicity.score_toxicity(docs, model, score="score", keep=["doc_id"])
            .select("doc_id", in_split("doc_id", 5).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def piece_tokens(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document under a SentencePiece model (by default the one in ``TOKENIZER_DIR``)."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    out = pieces.encode_pieces(docs, Path(model_file or default_piece_model()).read_bytes(), keep=["doc_id"])
    return out.select("doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"), "parity", "token_ids")


def default_piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a benchmark item in a document, with its span and edit distance."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_matches(docs, read(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and all spans as text."""
    found = secrets.find_secrets(read(spark, root, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["rank"] < 3)
    counts = [F.size(F.array_remove(F.transform("secrets", lambda s: s["kind"] == kind), False)).cast("long")
              .alias(f"n_{kind}") for kind in ("assign", "access", "hex", "entropy")]
    return found.select("doc_id", *counts[:3], F.sha2(secrets.span_list(known), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"), counts[3])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of documents that repeat an earlier document, with their offsets and the document that keeps them."""
    found = passages.repeated_passages(read(spark, root, "documents"))
    return found.select("doc_id", "start", "end", F.col("first_key").alias("kept_doc_id"))


def repeated_line_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks of lines that repeat an earlier document, with their offsets and the document that keeps them."""
    found = line_chunks.repeated_line_chunks(read(spark, root, "documents"))
    return found.select("doc_id", "start", "end", F.col("first_key").alias("kept_doc_id"))


def shingle_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links between sets of three-word shingles that agree to 90 percent or more."""
    found = shingles.shingle_groups(read(spark, root, "documents"), size=3, percent=90)
    return found.withColumnRenamed("component", "component_id")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with their near-duplicates of the same label; the lowest id of each linked group is kept."""
    found = vectors.vector_groups(read(spark, root, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def backoff_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a backoff model learned outside the held-out tenth."""
    found = backoff.backoff_scores(read(spark, root, "documents"), ~in_split("doc_id", 10))
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def token_alignment(spark: SparkSession, root: str, byte_file: str | None = None,
                    model_file: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer (by default those in ``TOKENIZER_DIR``) align."""
    byte_file = byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return alignment.align_tokenizers(read(spark, root, "documents"), Path(byte_file).read_text(),
                                      Path(model_file or default_piece_model()).read_bytes())


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best, among those found 30 times or more."""
    return collocations.collocations(read(spark, root, "documents"))


def repeated_strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document an earlier one holds in strings of 50 bytes, and the digest of what is left."""
    found = repeated_strings.remove_repeated_strings(read(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
