"""From raw documents to training files: five stages, each one operator over all that the stage before kept.

``run`` writes every stage's result as Parquet to the shared scratch folder and
reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltfleet.llm import common, decontaminate, mixing, simhash, token_files, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a network trained on the labelled ones does not find toxic."""
    return toxicity.drop_toxic(docs, common.table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate group: four-word shingles, at most four differing bits."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no ten-word passage with a benchmark item."""
    return decontaminate.drop_contaminated(docs, common.table(spark, tables_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, some repeated so that expected tokens meet the language weights."""
    return mixing.repeat_to_weights(docs, mixing.by_language(docs), mixing.LANGUAGE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the documents, read back as each document's place, length and checksum."""
    return token_files.token_files(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("source_mixing", mix_languages),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = common.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = common.materialize(stage(spark, docs, tables_dir), name)
    return docs
