"""Reports that run each operator with its standard settings on a folder of corpus tables.

The tables are ``documents``, ``benchmark``, ``labels`` and ``embeddings``. Reports contain counts,
spans and digests instead of full texts, so they are small enough to store with each corpus release.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    lit,
    sequence,
    sha2,
    size,
    transform,
)

from tillroll.llm import pii
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.documents import read_corpus_table
from tillroll.llm.embedding_dedup import embedding_duplicates
from tillroll.llm.jaccard_join import jaccard_components
from tillroll.llm.lexicon import Lexicon
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tillroll.llm.mixing import plan_mix
from tillroll.llm.prefixes import JaccardRule
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.toxicity import fit_lexicon, score_toxicity

NEAR_DUPLICATE_RULE = JaccardRule(width=3, percent=90)
SOURCE_WEIGHTS = (1, 2, 3)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with benchmark 13-grams and the items it matches."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(_read_texts(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled from each document, including copies, for a corpus-sized mix."""
    plan = plan_mix(read_corpus_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan.withColumn("row", explode(sequence(lit(1), "n_rows"))).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
    )


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's total and dropped line counts and its deduplicated text's digest."""
    docs = _read_texts(spark, folder)
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("text")).alias("kept_sha256")
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document names or quotes, with each match's coverage and span."""
    return scan_licenses(_read_texts(spark, folder)).select(
        "doc_id",
        _array_size("licenses").alias("n_matches"),
        array_sort(array_distinct("licenses.license_id")).alias("license_ids"),
        coalesce(array_max("licenses.coverage"), lit(0.0)).alias("best_coverage"),
        "licenses",
    )


def embedding_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's neighbors at 0.95 cosine similarity, cluster and representative flag."""
    return embedding_duplicates(read_corpus_table(spark, folder, "embeddings"))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster at 90% Jaccard similarity of 3-word shingles."""
    return jaccard_components(_read_texts(spark, folder), NEAR_DUPLICATE_RULE)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report passages duplicated from earlier documents and the digest of the remaining text."""
    return remove_repeated_passages(_read_texts(spark, folder)).select(
        "doc_id",
        (col("n_repeated") > 0).alias("has_repeats"),
        "n_words",
        "n_repeated",
        array_sort(array_distinct("passages.source_doc_id")).alias("source_doc_ids"),
        "passages",
        _sha256(col("text")).alias("kept_sha256"),
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the 20% holdout labels."""
    docs = _read_texts(spark, folder)
    scored = docs.select(
        "doc_id",
        score_toxicity(learn_corpus_lexicon(docs, folder))["score"].alias("score"),
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII counts by kind, rule-based span digest and serialized spans."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    rule_spans = F.filter("spans", lambda span: span["kind"] != pii.DISCOVERED_KIND)
    return pii.find_pii(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in pii.PII_KINDS
            if kind != pii.DISCOVERED_KIND
        ),
        _sha256(format_spans(rule_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        _array_size(filter_by_kind(pii.DISCOVERED_KIND)).alias("n_discovered"),
    )


def learn_corpus_lexicon(docs: DataFrame, folder: str) -> Lexicon:
    """Fit a lexicon on ``docs`` and the folder's labels, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, folder, "labels")
    return fit_lexicon(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _array_size(items: Column | str) -> Column:
    return size(items).cast("long")


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
