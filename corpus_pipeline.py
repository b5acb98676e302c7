"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before kept, and returns them with
the same columns; the last one adds the token ids.  Stages are written as
Parquet tables in the shared folder and read again, so each starts afresh.
Empty tables pass through all stages.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionscope.llm import decontaminate, line_chunks, passages, pieces, shingles, toxicity
from motionscope.llm.jobs import default_piece_model
from motionscope.llm.tables import in_split, read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose toxicity reaches one half; null and empty texts stay."""
    labels = read(spark, root, "labels").where(~in_split("doc_id", 5))
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model, score="_toxicity")
    return scored.where((F.col("_toxicity") < 0.5) | (F.coalesce(F.trim("text"), F.lit("")) == "")).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut blocks of lines that an earlier document holds; documents with nothing left go."""
    kept = passages.cut_spans(docs.withColumn("_blank", F.coalesce(F.trim("text"), F.lit("")) == ""),
                              line_chunks.repeated_line_chunks(docs))
    left = kept.where(F.col("_blank") | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the lowest id of each group of documents whose five-word shingles agree to 80 percent or more.

    Of repeated rows one stays.  Documents without an id stay beside their copies.
    Where an id has several texts, each is judged alone.
    """
    versions = docs.withColumn("_version", F.xxhash64("text"))
    keyed = versions.select(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "_version")).alias("_key"), "text")
    groups = shingles.shingle_groups(keyed, key="_key", size=5, percent=80)
    copies = groups.where(F.col("component.doc_id") < F.col("_key.doc_id")).select("_key.*").distinct()
    kept = versions.join(copies, ["doc_id", "_version"], "left_anti")
    return kept.dropDuplicates(["doc_id", "_version"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item, up to small edits."""
    found = decontaminate.benchmark_matches(docs, read(spark, root, "benchmark"), matches="_matches")
    return found.where(F.size("_matches") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of each text, and whether they were verified."""
    return pieces.encode_pieces(docs, Path(default_piece_model()).read_bytes())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the data folder ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
