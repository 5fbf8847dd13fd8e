"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that its predecessor kept and returns those that it
keeps, with the same columns; the last returns packed sequences. ``run`` writes every
stage's result to the shared checkpoint folder before the next one starts, so a lost
executor costs the work of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import exact_dedup, packing, simhash, suffix_dedup, toxicity
from hirelake.llm.tables import documents, kept
from hirelake.plans.jobs import job


@job
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of grade 0, by a model fitted on the labelled ones among them."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    graded = toxicity.grade_texts(docs, toxicity.train(docs, labels))
    return graded.where(~F.col("toxic")).select(docs.columns)


@job
def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, ignoring the case of A-Z."""
    return exact_dedup.mark_exact_duplicates(docs).where("kept").select(docs.columns)


@job
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.
    Rows that share an id stay or go together; rows without an id stay."""
    groups = simhash.near_duplicate_groups(docs)
    dropped = (groups.where("doc_id is not null").groupBy("doc_id")
               .agg(F.min(F.col("doc_id") != F.col("component_id")).alias("dropped")).where("dropped"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


@job
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that a document before them has. A
    document of which nothing is left stays with an empty text."""
    left = suffix_dedup.remove_repeated_passages(docs).withColumnRenamed("kept_text", "text")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


@job
def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2,048 tokens: where each piece of a document lies, and its token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("suffix-array dedup", drop_repeated_passages),
    ("best-fit packing", pack),
]


@job
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
