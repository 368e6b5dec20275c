"""Score document toxicity with a weighted lexicon, and train the lexicon from labels.

Scoring is a single pass with no shuffle; see ``lexicon`` for term matching. Training counts words
and stems in labelled examples on the cluster, then fits weights for the most predictive terms.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    log,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from tillroll.functions.chance import seeded_hash
from tillroll.llm.lexicon import (
    ALLOWLIST_PHRASES,
    Lexicon,
    LexiconMatcher,
    normalize_text,
)
from tillroll.llm.tasks import decode, make_text_udf
from tillroll.sources.scratch import stage

STEM_LENGTHS = (4, 5, 6, 7)
# Minimum log-likelihood ratio of a term's observed toxic rate against the overall toxic rate.
MIN_EVIDENCE = 4.0
WEIGHT_PENALTY = 0.005
TRAINING_STEPS = 300


def score_toxicity(lexicon: Lexicon) -> Column:
    """Return a struct with the toxicity ``score`` (0 to 1) and matched ``terms`` of ``text``.

    The score depends only on the text, which is not truncated, so identical texts score the same
    regardless of other columns. Null or empty texts score the base rate.
    """
    matcher = LexiconMatcher(lexicon)
    return make_text_udf(
        lambda texts: (matcher.score(decode(text)) for text in texts),
        "struct<score double, terms array<string>>",
    )("text")


def filter_toxic_docs(
    docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` that score strictly below ``threshold``, preserving all columns.

    Rows are scored independently, including duplicates and rows with a null id.
    """
    return docs.filter(score_toxicity(lexicon)["score"] < threshold)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 5_000,
    allowlist: Sequence[str] = ALLOWLIST_PHRASES,
) -> Lexicon:
    """Fit a lexicon of up to ``max_terms`` terms to ``labels`` (doc_id, toxic as 0 or 1).

    At most ``max_examples`` labels are sampled, by a hash of their id. Null labels and labels with
    no matching document are ignored. Duplicate texts count once, and are toxic if any copy is.
    With no toxic examples, the lexicon is empty and every text scores below 0.5.
    """
    sampled_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    sampled_labels = sampled_labels.orderBy(seeded_hash(0, "doc_id"), "toxic").limit(
        max_examples
    )
    normalized_text = make_text_udf(
        lambda texts: map(normalize_text, map(decode, texts)), "string"
    )("text")
    examples = stage(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(normalized_text.alias("text"), "toxic")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    n_examples, n_toxic = examples.agg(F.count("*"), count_if(col("toxic") > 0)).first()
    terms = _select_toxic_terms(examples, (n_toxic + 1) / (n_examples + 2), max_terms)
    weights, base_rate = _fit_weights(examples, terms, allowlist)
    term_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight >= 1
    }
    return Lexicon(term_weights, allowlist, base_rate)


def _select_toxic_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> list[str]:
    """Select the words and stems that are significantly overrepresented in toxic texts."""

    def extract_stems(length: int) -> Column:
        long_words = F.filter("words", lambda word: F.length(word) >= length)
        return transform(
            long_words, lambda word: concat(substring(word, 1, length), lit("*"))
        )

    def log_likelihood_ratio(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (expected_rate * col("n")))
        ).otherwise(0.0)

    terms = array_distinct(concat("words", *map(extract_stems, STEM_LENGTHS)))
    n_toxic = col("n_toxic")
    n_clean = col("n") - col("n_toxic")
    ranked_terms = (
        examples.select("toxic", array_distinct(split("text", " ")).alias("words"))
        .select("toxic", explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
        .filter((n_toxic > toxic_rate * col("n")) & (col("term") != ""))
        .withColumn(
            "evidence",
            log_likelihood_ratio(n_toxic, toxic_rate)
            + log_likelihood_ratio(n_clean, 1 - toxic_rate),
        )
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
    )
    return [row["term"] for row in ranked_terms.limit(max_terms).collect()]


def _fit_weights(
    examples: DataFrame, terms: list[str], allowlist: Sequence[str]
) -> tuple[np.ndarray, float]:
    """Fit maximum-likelihood term weights and a base rate by expectation maximisation.

    Each toxic label is attributed to the text's terms according to their current weights. A small
    L1 penalty drives the weights of words that merely co-occur with toxic terms towards zero.
    """
    matcher = LexiconMatcher(Lexicon(dict.fromkeys(terms, 1.0), allowlist))
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}

    def match_terms(texts: list[bytes]) -> Iterator[list[tuple[int, float]]]:
        for term_densities in map(matcher.densities, map(decode, texts)):
            yield [
                (term_to_id[term], density) for term, density in term_densities.items()
            ]

    hits = make_text_udf(match_terms, "array<struct<term int, density double>>")("text")
    features = examples.select(
        xxhash64("text").alias("key"), "toxic", hits.alias("hits")
    )
    table = features.toArrow().sort_by("key")
    is_toxic = table["toxic"].to_numpy() > 0
    text_ids = pc.list_parent_indices(table["hits"]).to_numpy()
    term_ids, densities = (
        column.to_numpy() for column in pc.list_flatten(table["hits"]).flatten()
    )

    exposure = np.bincount(term_ids, densities, len(terms)) + WEIGHT_PENALTY
    weights, intercept = np.ones(len(terms)), 0.1
    for _ in range(TRAINING_STEPS):
        raw_scores = intercept + np.bincount(
            text_ids, weights[term_ids] * densities, len(is_toxic)
        )
        label_ratios = is_toxic / -np.expm1(-raw_scores)
        weights *= (
            np.bincount(term_ids, label_ratios[text_ids] * densities, len(terms))
            / exposure
        )
        intercept = (intercept * label_ratios.sum() + 0.5) / (len(is_toxic) + 1)
    return weights, float(-np.expm1(-intercept))
