"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule computes a ratio between 0 and 1 and rejects documents whose ratio exceeds a cutoff. Cutoffs are calibrated
per stratum, such as a language, on labelled documents: a cutoff is eligible only if an exact binomial test shows
that it meets the bound (Angelopoulos et al., "Learn then Test", 2021). Only built-in Spark SQL functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.llm.binomial import lower_tail
from gaugebook.llm.joins import binary_labels
from gaugebook.llm.texts import WORD_PATTERN, sanitize_text
from gaugebook.operators.merge import broadcast_if_small
from gaugebook.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Must be a power of two, because n-gram hashes are built by repeatedly doubling the width.
REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The (numerator, denominator) columns of each rule's ratio.
RULES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "letterless_share": ("n_letterless", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}
# Candidate cutoffs are the multiples of 1 / CUTOFF_STEPS.
CUTOFF_STEPS = 200


def quality_signals(docs: DataFrame, stratum: str) -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, the counts below, ``base_failed`` and the ratios in `RULES`.

    - ``n_words``, ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: characters matching `SYMBOL_PATTERN`;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any 8-gram that occurs more than once.

    A text fails the base rules if it has fewer than 20 words or over 30 percent of them are repeated. Null and empty
    texts have all-zero signals and fail. The counts are materialized so that later steps do not rescan the texts.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    texts = docs.select(
        "doc_id", F.col(stratum).alias("stratum"), sanitize_text("text").alias("text")
    )
    # A generator keeps the optimiser from inlining the two splits into every expression that references them.
    splits = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = texts.select("*", F.inline(F.array(splits))).select(
        "doc_id",
        "stratum",
        *(
            count.cast("long").alias(name)
            for name, count in {
                "n_words": F.size(words),
                "word_chars": F.length(F.array_join(words, "")),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
                "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
                "n_repeat_words": _count_repeated_words(words),
                "n_lines": F.size(lines),
                "n_letterless": F.size(
                    F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
                ),
                "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            }.items()
        ),
    )
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        materialize(counts)
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumns(
            {
                rule: F.zeroifnull(F.try_divide(num, denom))
                for rule, (num, denom) in RULES.items()
            }
        )
        .drop("n_lines", "n_letterless", "n_capitals")
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.1,
    confidence: float = 0.95,
) -> DataFrame:
    """Choose a ``cutoff`` for each ``stratum`` and ``rule`` from ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad).

    With the given confidence, simultaneously across strata, the combined rules reject at most ``max_false_rejection``
    of the good documents that pass the base rules. That budget is split equally among the rules, and the significance
    level is divided among strata and rules (Bonferroni correction). A rule's cutoffs need no further correction,
    because they are nested. The eligible cutoff with the highest accuracy is selected, so the budget is used only
    where it improves accuracy. Ties go to the most lenient cutoff.

    Strata with too few good labels to reach significance are omitted. Rows marked ``pooled`` hold the cutoffs for all
    strata combined. Null labels are ignored, and conflicting labels resolve to good.
    """
    quality_labels = binary_labels(labels, "quality").toDF("doc_id", "good")
    holdout = signals.filter(~F.col("base_failed")).join(quality_labels, "doc_id")
    steps = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), _cutoff_step(F.col(rule)).alias("step"))
            for rule in RULES
        )
    )
    test_keys = ["pooled", "stratum", "rule"]
    histogram = materialize(
        holdout.select("stratum", "good", F.inline(steps))
        .withColumn("pooled", F.explode(F.lit([False, True])))
        .withColumn("stratum", F.when(~F.col("pooled"), F.col("stratum")))
        .groupBy(*test_keys, "step")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    )
    tests = histogram.select(test_keys).distinct()
    alpha = (1 - confidence) / max(tests.count(), 1)

    step_grid = tests.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(CUTOFF_STEPS)))
    )
    higher_steps = (
        Window.partitionBy(test_keys)
        .orderBy(F.desc("step"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    candidates = (
        histogram.unionByName(step_grid, allowMissingColumns=True)
        .withColumns(
            {
                "n_good": F.sum("good").over(Window.partitionBy(test_keys)),
                "good_rejected": F.zeroifnull(F.sum("good").over(higher_steps)),
                "bad_rejected": F.zeroifnull(F.sum("bad").over(higher_steps)),
            }
        )
        .filter(F.col("good").isNull())
        .withColumn(
            "p_value",
            lower_tail(
                F.col("good_rejected"),
                F.col("n_good"),
                max_false_rejection / len(RULES),
            ),
        )
    )
    cutoff = (F.col("step") / CUTOFF_STEPS).alias("cutoff")
    stats = F.struct(cutoff, "n_good", "good_rejected", "bad_rejected", "p_value")
    score = F.struct(F.col("bad_rejected") - F.col("good_rejected"), "step")
    best = (
        candidates.filter(F.col("p_value") <= alpha)
        .groupBy(test_keys)
        .agg(F.max_by(stats, score).alias("choice"))
    )
    return materialize(best.select(*test_keys, "choice.*"))


def apply_cutoffs(signals: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add each row's ``failed_rules``, its ``kept`` flag and the type of ``guarantee`` that applies.

    The guarantee is ``stratum`` if the row's stratum, which may be null, has its own cutoffs. Other rows fall back to
    the ``pooled`` cutoffs, whose bound holds for the corpus but not per stratum; omit those from ``cutoffs`` to
    disable the fallback. With ``none``, only the base rules apply. A ratio equal to its cutoff passes.
    """
    cutoff_map = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
        "_limits"
    )
    per_stratum = (
        cutoffs.filter(~F.col("pooled"))
        .groupBy(F.col("stratum").alias("_stratum"))
        .agg(cutoff_map)
    )
    pooled = dict(cutoffs.filter("pooled").select("rule", "cutoff").collect())
    joined = signals.join(
        broadcast_if_small(per_stratum, per_stratum.count()),
        F.col("stratum").eqNullSafe(F.col("_stratum")),
        "left",
    )
    failures = (
        F.when(
            _cutoff_step(F.col(rule)) / CUTOFF_STEPS
            > F.coalesce(F.col("_limits")[rule], F.lit(pooled.get(rule))),
            rule,
        )
        for rule in RULES
    )
    return (
        joined.withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .withColumn(
            "guarantee",
            F.nvl2("_limits", F.lit("stratum"), F.lit("pooled" if pooled else "none")),
        )
        .drop("_stratum", "_limits")
    )


def _cutoff_step(ratio: Column) -> Column:
    """Return the lowest step whose cutoff is at least ``ratio``."""
    return F.ceil(ratio * CUTOFF_STEPS)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, even if ``body`` references it in a loop."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams in O(n log n) time.

    Most texts have no repeated n-grams, which a fast hash check detects. Otherwise the n-grams are sorted so that
    duplicates are adjacent, and the duplicates are then sorted by position so that overlaps are counted once.
    """
    n_ngrams = F.size(words) - REPEAT_WINDOW + 1

    def build_ngram(start: Column) -> Column:
        # Inside a loop, slicing would copy the whole array for every n-gram.
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def hash_ngrams(hashes: Column, width: int) -> Column:
        def hash_pairs(values: Column) -> Column:
            return F.zip_with(
                values,
                F.slice(values, width + 1, F.size(values)),
                lambda x, y: F.xxhash64(x, y),
            )

        return (
            hashes
            if width == REPEAT_WINDOW
            else hash_ngrams(_let(hashes, hash_pairs), 2 * width)
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    starts = F.sequence(F.lit(0), n_ngrams - 1)
    all_distinct = (
        F.size(F.array_distinct(F.slice(hash_ngrams(words, 1), 1, n_ngrams)))
        == n_ngrams
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(build_ngram(start).alias("words"), start.alias("start")),
    )
    count = _let(_let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    return F.when(n_ngrams < 2, 0).when(all_distinct, 0).otherwise(count)
