"""Predict reason codes for incidents that were logged with only a description."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.text import normalize_name, normalize_or_null
from gaugebook.functions.times import time_literal
from gaugebook.operators.merge import join_summary
from gaugebook.sources.scratch import materialize

# Laplace smoothing: the pseudocount added to every (word, code) pair.
SMOOTHING = 1.0


def infer_reason_codes(incidents: DataFrame, train_before: date) -> DataFrame:
    """Predict a code for every incident that has a description and is not in the training set.

    The training set is the labeled incidents that start before ``train_before``. Later labeled incidents
    keep their ``known_code`` alongside the prediction, so that accuracy can be evaluated.
    """
    described = incidents.select(
        "event_id",
        normalize_name("reason_desc").alias("text"),
        normalize_or_null("reason_code").alias("code"),
        (F.col("start_dt") < time_literal(train_before)).alias("is_early"),
    ).filter(F.col("text") != "")
    is_training = F.col("is_early") & F.col("code").isNotNull()
    training_set = materialize(
        described.filter(is_training)
        .groupBy("text", "code")
        .agg(F.count("*").alias("rows"))
    )
    inference_set = described.filter(~is_training)
    most_frequent_code = (
        training_set.groupBy("code")
        .agg(F.sum("rows").alias("score"))
        .agg(_best_code())
        .scalar()
    )
    predictions = _naive_bayes(training_set, inference_set.select("text").distinct())
    return join_summary(inference_set, predictions, ["text"], "left").select(
        "event_id",
        F.col("code").alias("known_code"),
        F.coalesce("best_code", most_frequent_code).alias("predicted_code"),
    )


def _naive_bayes(examples: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the most likely code for each text, among the codes that share a word with it.

    The model is stored as a table of word counts and applied with a join, so neither the vocabulary nor
    the list of codes has to fit on one machine. Out-of-vocabulary words are ignored.
    """
    word = F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+"), 0))
    ).alias("word")
    counts = materialize(
        examples.select("code", "rows", word)
        .groupBy("word", "code")
        .agg(F.sum("rows").alias("uses"))
    )
    vocabulary = counts.select("word").distinct()
    smoothed_total = (
        F.col("code_uses") + SMOOTHING * vocabulary.agg(F.count("*")).scalar()
    )
    code_stats = (
        examples.groupBy("code")
        .agg(F.log(F.sum("rows")).alias("log_prior"))
        .join(counts.groupBy("code").agg(F.sum("uses").alias("code_uses")), "code")
        .select("code", "log_prior", F.log(smoothed_total).alias("log_uses"))
    )
    words = texts.select("text", word)
    lengths = (
        join_summary(words, vocabulary, ["word"])
        .groupBy("text")
        .agg(F.count("*").alias("known_words"))
    )
    word_weight = F.log1p(F.col("uses") / SMOOTHING)
    evidence = (
        words.join(counts, "word")
        .groupBy("text", "code")
        .agg(F.sum(word_weight).alias("evidence"))
    )
    score = (
        F.col("log_prior")
        + F.col("evidence")
        - F.col("known_words") * F.col("log_uses")
    )
    # Round so that floating-point summation order cannot decide a tie.
    scored = (
        join_summary(evidence, code_stats, ["code"])
        .join(lengths, "text")
        .withColumn("score", F.round(score, 9))
    )
    return scored.groupBy("text").agg(_best_code())


def _best_code() -> Column:
    """Select the code with the highest ``score``, breaking ties alphabetically."""
    return F.min(F.struct(-F.col("score"), "code"))["code"].alias("best_code")
