"""Mix data sources according to target weights, with exact word budgets.

Each document gets a pseudorandom sampling key from a hash of its id. A source is read in key order for as many full
epochs as its budget allows, followed by a partial epoch that stops at the word where the budget runs out. This
requires a prefix sum of word counts. The keys are uniformly distributed, so equal-width key ranges are balanced: each
range is sorted and summed independently, then offset by the totals of the preceding ranges. This avoids sorting a
whole source in one task, and the text itself is never sorted.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.numbers import integer_divide
from gaugebook.llm.joins import row_identity
from gaugebook.llm.texts import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    sanitize_text,
    word_count,
)
from gaugebook.operators.merge import broadcast_if_small
from gaugebook.operators.running import (
    with_running_aggregates,
    sum_before,
    with_range_blocks,
)
from gaugebook.sources.scratch import materialize

# Average number of documents per key range within a source.
RANGE_DOCUMENTS = 250
MAX_RANGES = 1 << 20


class Recipe(NamedTuple):
    """Configuration for a data mix.

    ``weights`` is either a mapping by source or a list assigned round-robin to the sources, sorted by name in code
    point order with null last. The total budget is a ``share`` of all words, split among the sources by weight. A
    source's target is capped at ``max_epochs`` times its size, and the excess is redistributed to the others. A source
    without a positive weight gets no budget.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: float = 3
    seed: int = 0


def plan_mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, and words ``taken``.

    The words sampled from a source, summed over all epochs, equal its target rounded to a whole word. The plan is
    deterministic for a given seed, regardless of partitioning. Null is treated as a regular source, a null text has no
    words, and duplicate rows count as separate documents.
    """
    sampled_words = F.col("epochs") * F.col("size") + F.greatest(
        F.least("words_left", "size"), F.lit(0)
    )
    plan = _with_remaining_budget(docs, recipe)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "origin.source",
    )


def mix_documents(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the documents selected by `plan_mix` with all their columns, one row for each time they are sampled.

    At most one row per source is truncated, and its ``n_chars`` is updated if that column exists. Documents with no
    words use no budget and are dropped. The texts only need to be joined with each source's cutoff key.
    """
    remaining = F.col("words_left")
    size = F.col("size")
    key = F.col("key")
    epochs = F.col("epochs")
    cutoff = F.max(F.when(remaining > 0, F.struct(key, remaining, size))).alias("last")
    cutoffs = materialize(
        _with_remaining_budget(docs, recipe)
        .filter(size > 0)
        .groupBy("origin", epochs)
        .agg(cutoff)
    )
    rows = (
        docs.filter(F.col("text").rlike(WORD_PATTERN))
        .select(
            F.struct("source").alias("origin"),
            _sampling_key(recipe).alias("key"),
            F.struct("*").alias("document"),
        )
        .join(broadcast_if_small(cutoffs, cutoffs.count()), "origin")
    )
    full_docs = _repeat_rows(
        rows, epochs + F.when(key < F.col("last.key"), 1).otherwise(0)
    )

    # Duplicate rows share a key, so the remaining budget at the cutoff key may cover several full copies.
    cutoff_docs = materialize(
        rows.filter(key == F.col("last.key"))
        .dropDuplicates(["origin"])
        .select("document", "last.*")
    )
    spaced_words = F.regexp_extract_all(
        sanitize_text("document.text"),
        F.lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"),
        0,
    )
    prefix = F.array_join(F.slice(spaced_words, 1, (remaining % size).cast("int")), "")
    truncated = F.col("document").withField("text", prefix)
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", F.length(prefix).cast(docs.schema["n_chars"].dataType)
        )
    truncated_docs = (
        cutoff_docs.filter(remaining % size > 0)
        .select(truncated.alias("document"))
        .select("document.*")
    )
    return full_docs.union(
        _repeat_rows(cutoff_docs, integer_divide(remaining, size))
    ).union(truncated_docs)


def source_targets(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each ``origin`` with its ``documents``, ``source_size``, ``weight``, ``target`` and integer ``budget``.

    Uses water-filling: the words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    sources = doc_sizes.groupBy("origin").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources = materialize(_with_weights(sources, recipe.weights))
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(recipe.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining = F.sum("source_size") * float(recipe.share) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = F.least(cap, weight * words_per_weight)
            budget = F.least(F.round(target), F.floor(cap)).cast("long")
            return sources.withColumns({"target": target, "budget": budget})
        words_per_weight = next_words_per_weight


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    name = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    order_by = ["is_null", "origin"]
    blocks = with_range_blocks(
        sources.withColumns({"corpus": F.lit(0), "is_null": name.isNull()}),
        [],
        order_by,
        "block",
    )
    ranked = with_running_aggregates(
        blocks, ["corpus"], "block", order_by, {"rank": sum_before(F.lit(1))}
    )
    weight = F.lit([float(weight) for weight in weights])[
        F.pmod("rank", F.lit(len(weights))).cast("int")
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _sampling_key(recipe: Recipe) -> Column:
    return F.struct(
        F.xxhash64(F.lit(recipe.seed), "doc_id").alias("draw"),
        row_identity().alias("identity"),
    )


def _with_remaining_budget(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Add the source's full ``epochs`` and ``words_left``, the partial epoch's remaining budget before each row."""
    origin = F.struct("source").alias("origin")
    size = word_count("text").alias("size")
    doc_sizes = materialize(
        docs.select("doc_id", origin, size, _sampling_key(recipe).alias("key"))
    )
    targets = source_targets(doc_sizes, recipe)
    n_ranges = F.least(F.ceil(F.col("documents") / RANGE_DOCUMENTS), F.lit(MAX_RANGES))
    key_range = F.shiftright(F.shiftright("key.draw", 32) * n_ranges, 32)
    bucketed = doc_sizes.join(
        broadcast_if_small(targets, targets.count()), "origin"
    ).withColumn("range", key_range)
    budget = F.col("budget")
    source_size = F.greatest("source_size", F.lit(1))
    return with_running_aggregates(
        bucketed, ["origin"], "range", ["key"], {"before": sum_before("size")}
    ).withColumns(
        {
            "epochs": integer_divide(budget, source_size),
            "words_left": budget % source_size - F.col("before"),
        }
    )


def _repeat_rows(rows: DataFrame, n_copies: Column) -> DataFrame:
    return rows.select(
        "document", F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
    ).select("document.*")
