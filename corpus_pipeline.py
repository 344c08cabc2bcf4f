"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a table read
back from storage, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, line_dedup, ordinal_quality, packing, queries, shingle_join
from strata.llm.common import small_side, stored, temporary_tables


def keep_clean_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic or junk, by a model fitted on the labels."""
    model = ordinal_quality.fit_quality(docs, queries.ratings(spark, sf_dir))
    grade = ordinal_quality.grader(model, queries.CLEAN)
    return docs.where(grade("text")["probability"] >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat earlier ones; a document of which nothing is left goes."""
    shorter = line_dedup.remove_repeated_lines(docs)
    return (shorter.where((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.when(F.col("n_lines_removed") == 0, F.col("n_chars"))
                        .otherwise(F.length("text")).cast("long"))
            .select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id."""
    groups = shingle_join.near_duplicate_groups(docs)
    others = stored(groups.where("component_id <> doc_id").select("doc_id"), "near-duplicates")
    return docs.join(small_side(others), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = decontaminate.find_benchmark_items(docs, queries.table(spark, sf_dir, "benchmark"))
    leaks = stored(found.select("doc_id").distinct(), "leaks")
    return docs.join(small_side(leaks), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.pack_documents(docs, queries.tokenizer_file(), queries.END_OF_TEXT, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_clean_prose),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` of a folder, storing each one's result."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark) as keep:
            docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
