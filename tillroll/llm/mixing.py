"""Upsample and downsample documents so that each source reaches its target share of words.

A sampling rate of 1.4 gives each document in a source one copy, plus a second with probability
0.4. Independent Bernoulli draws would miss the target by many documents, so the draws are coupled
by pivotal sampling (Deville and Tillé, 1998): two documents pool their fractional mass, which is
randomly transferred to one of them until one is full or empty. The other is paired with the next
document. Each node of a reduction tree processes a few dozen documents and passes one remainder to
its parent. Inclusion probabilities are preserved, and each source is within half a document of
its target.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tillroll.functions.chance import seeded_hash, uniform
from tillroll.llm.documents import transform_documents, with_text_key
from tillroll.operators.ordering import add_row_positions
from tillroll.sources.scratch import stage

FAN_IN = 64
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan: (document, n_rows, size, source_size, target, copies).

    ``size`` is the number of words, split on ASCII whitespace. A budget of ``volume`` times the
    total word count is divided among the sources by ``weights``: either a mapping by source name,
    defaulting to 0, or a list cycled over the sources in code point order. Null counts as a source
    and sorts last. Each ``target`` is capped at ``max_copies`` times its ``source_size``; the
    excess is redistributed to the other sources by weight.

    ``document`` is a struct of doc_id, source and text_key. The ``n_rows`` rows that share this
    key (compared null-safely) each get the same ``copies``. Null or empty texts get no copies, and
    long texts are never split. The result depends on ``seed`` and the input rows, but not on row
    order or partitioning, even when sizes tie. Other columns are not read. Empty input returns an
    empty result.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = stage(
        with_text_key(docs)
        .groupBy(_document_key().alias("document"), size.alias("size"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("words", col("size") * col("n_rows"))
    )
    sources = doc_sizes.groupBy("document.source").agg(
        F.sum("words").alias("source_size"),
        ceil(F.count("*") / FAN_IN).alias("n_leaves"),
    )
    sources = _with_targets(_with_weights(sources, weights), volume, max_copies)

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    leaves = doc_sizes.join(
        sources, col("document.source").eqNullSafe(col("source"))
    ).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        floor(rate).alias("sure"),
        (rate % 1 * col("words")).alias("mass"),
        pmod(seeded_hash(seed, "document"), "n_leaves").alias("node"),
    )
    rounded = _tree_reduce(leaves, sources.agg(F.max("n_leaves")).first()[0] or 1, seed)
    copies = col("sure") + (2 * col("mass") >= col("words")).cast("long")
    return rounded.select(
        "document",
        "n_rows",
        "size",
        "source_size",
        "target",
        when(col("size") > 0, copies).otherwise(0).alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` according to ``plan_mix``, adding a 1-based ``copy`` index."""

    def resample(rows: DataFrame) -> DataFrame:
        sampled = plan_mix(rows, weights, volume, max_copies, seed).filter("copies > 0")
        return (
            rows.withColumn("document", _document_key())
            .join(sampled, "document")
            .withColumn("copy", explode(sequence(lit(1), "copies")))
        )

    return transform_documents(
        docs, resample, reads=("doc_id", "text", "source"), adds=("copy",)
    )


def _document_key() -> Column:
    return struct("doc_id", "source", "text_key")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    weight_array = array(*(lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        indices = (
            when(col("source").eqNullSafe(name), i) for i, name in enumerate(weights)
        )
        weight = coalesce(get(weight_array, coalesce(*indices)), lit(0.0))
        return stage(sources.withColumn("weight", weight))
    indexed, _ = add_row_positions(sources, asc_nulls_last("source"))
    return indexed.withColumn(
        "weight", weight_array[(col("position") % len(values)).cast("int")]
    )


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling the word budget across the sources.

    Raises the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    cap = (max_copies * col("source_size")).cast("double")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = volume * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _tree_reduce(rows: DataFrame, n_nodes: int, seed: int) -> DataFrame:
    """Redistribute ``mass`` until it is 0 or ``words`` in all but one row per source."""
    is_fractional = (col("mass") > 0) & (col("mass") < col("words"))
    resolved_dfs = []
    for depth in count():
        rows = _pivotal_sample_nodes(rows, uniform(seed, lit(depth), "document"))
        if n_nodes == 1:
            return reduce(DataFrame.unionByName, resolved_dfs, rows)
        rows = stage(rows)
        resolved_dfs.append(rows.filter(~is_fractional))
        rows = rows.filter(is_fractional).withColumn("node", expr(f"node div {FAN_IN}"))
        n_nodes = math.ceil(n_nodes / FAN_IN)


def _pivotal_sample_nodes(rows: DataFrame, draw: Column) -> DataFrame:
    """Run pivotal sampling in each node, largest row first, so the remainder tends to be small.

    The sort order must be independent of the random draws, or the transfers would be biased.
    """
    entry = struct("words", *rows.drop("words").columns, draw.alias("draw"))
    nodes = rows.groupBy("document.source", "node").agg(
        sort_array(collect_list(entry), asc=False).alias("entries")
    )
    candidates = transform(
        "entries",
        lambda row, index: _candidate_struct(
            index, row["words"], row["mass"], row["draw"]
        ),
    )
    sentinel = _candidate_struct(lit(-1), lit(0).cast("long"), lit(0.0), lit(0.0))
    initial_state = _state_struct(sentinel, array().cast("array<int>"))
    pivot = col("outcome.holder")
    selected_indices = col("outcome.whole")

    def update_mass(row: Column, index: Column) -> Column:
        mass = when(index == pivot["place"], pivot["mass"])
        mass = mass.when(
            array_contains(selected_indices, index), row["words"]
        ).otherwise(0.0)
        return row.withField("mass", mass)

    return (
        nodes.select(
            "entries",
            aggregate(candidates, initial_state, _pivotal_step).alias("outcome"),
        )
        .select(inline(transform("entries", update_mass)))
        .drop("draw")
    )


def _pivotal_step(state: Column, candidate: Column) -> Column:
    """Transfer mass between the pivot (the row with the remainder) and the next candidate.

    The expected mass of both rows is unchanged.
    """
    pivot = state["holder"]
    selected_indices = state["whole"]
    total_mass = pivot["mass"] + candidate["mass"]
    gain = least(pivot["words"] - pivot["mass"], candidate["mass"])
    loss = least(pivot["mass"], candidate["words"] - candidate["mass"])

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        filled_state = _state_struct(
            donor.withField("mass", total_mass - recipient["words"]),
            array_append(selected_indices, recipient["place"]),
        )
        partial_state = _state_struct(
            recipient.withField("mass", total_mass), selected_indices
        )
        return when(total_mass >= recipient["words"], filled_state).otherwise(
            partial_state
        )

    pivot_gains = candidate["draw"] * (gain + loss) < loss
    return when(pivot_gains, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )


def _candidate_struct(
    index: Column, words: Column, mass: Column, draw: Column
) -> Column:
    return struct(
        index.alias("place"),
        words.alias("words"),
        mass.alias("mass"),
        draw.alias("draw"),
    )


def _state_struct(pivot: Column, whole: Column) -> Column:
    return struct(pivot.alias("holder"), whole.alias("whole"))
