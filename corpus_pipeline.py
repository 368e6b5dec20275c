"""Turns a raw corpus into a training mix.

The stages remove toxic documents, duplicate lines, near-duplicates and benchmark-contaminated
documents, then resample the sources to their target weights. Each stage is written as Parquet to
the shared directory before the next reads it, so losing an executor recomputes at most part of one
stage.

Every stage processes texts without truncation, treats null text as empty, handles duplicate rows
identically, preserves extra columns regardless of name, and returns empty output for empty input.

    spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.documents import read_corpus_table
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.mixing import mix_sources
from tillroll.llm.queries import SOURCE_WEIGHTS, learn_corpus_lexicon
from tillroll.llm.toxicity import filter_toxic_docs
from tillroll.session import open_session
from tillroll.sources.scratch import stage


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a lexicon learned from the labels in ``sf_dir``.

    Empty and null texts are kept.
    """
    return filter_toxic_docs(
        docs,
        learn_corpus_lexicon(read_corpus_table(spark, sf_dir, "documents"), sf_dir),
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``. Rows left empty are kept."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicate documents.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Rows with no words or a null id belong to no component and are kept.
    """
    return drop_near_duplicates(docs)


def filter_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document zero to three times, numbered by ``copy``. Drop those with no words."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", filter_contaminated_documents),
    ("source_mixing", resample_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    options = parser.parse_args()
    run(open_session("corpus pipeline"), options.folder).write.parquet(options.output)
