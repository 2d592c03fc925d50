"""Predefined queries that run the corpus operators on a dataset's ``documents`` and ``labels``.

Each takes ``(spark, data_dir)`` and returns one row per document. Where a query's result, or its exact columns, can
be expressed in SQL, a DuckDB reference query is defined next to it, and the tests compare the two.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.llm import (
    bpe,
    credentials,
    exact_dedup,
    language,
    lm_scoring,
    mixing,
    near_dedup,
    quality,
    toxicity,
)
from gaugebook.llm.texts import limit_arrow_batch_size

WORD_TOKENIZER = "word_bpe_49k.json"
# Target the same word count as the corpus, with at most three epochs per source.
STANDARD_MIX = mixing.Recipe(weights=(5, 2, 1), share=1.0, max_epochs=3)

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary ``quality`` and ``toxic`` labels for a subset of the documents, keyed by ``doc_id``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def word_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the lowercasing word tokenizer. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of ``n_folds``. Null ids belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_language_filter(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = toxicity.fit_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


SOURCE_SIZES_SQL = f"""
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WORDS_SQL.format("text")}) AS size FROM documents)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under `STANDARD_MIX`."""
    return mixing.plan_mix(read_documents(spark, data_dir), STANDARD_MIX)


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
  len(list_filter(regexp_extract_all(text,
      '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2),
    lambda found: length(found) >= 6)) AS n_assign,
  len(regexp_extract_all(text, 'AKIA[A-Z0-9]{16,}')) AS n_access,
  len(regexp_extract_all(text, '[0-9a-f]{24,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    scanned = credentials.scan_secrets(
        read_documents(spark, data_dir), repository="doc_id", owner="source"
    )

    def filter_by(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in credentials.BASE_KINDS
        ),
        F.sha2(format_spans(filter_by("kind", *credentials.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *(
            F.size(filter_by("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
        format_spans(filter_by("verdict", "live")).alias("live_spans"),
    )


BASE_QUALITY_SQL = rf"""
WITH parts AS MATERIALIZED (
  SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words,
    [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents),
placed AS (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
  SELECT number, place, list(word) OVER (PARTITION BY number ORDER BY place ROWS 7 PRECEDING) AS words
  FROM placed QUALIFY place >= 8),
repeated AS (SELECT number, place FROM windows QUALIFY count(*) OVER (PARTITION BY number, words) > 1),
covered AS (SELECT number, count(DISTINCT place - back) AS n FROM repeated, range(8) AS steps(back) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (number)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the quality rules, using per-language cutoffs calibrated on the labels."""
    signals = quality.quality_signals(read_documents(spark, data_dir), stratum="lang")
    results = quality.apply_cutoffs(
        signals, quality.calibrate_cutoffs(signals, read_labels(spark, data_dir))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules, "guarantee"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under an n-gram model trained on six sevenths of the documents."""
    limit_arrow_batch_size(spark)
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = lm_scoring.fit_ngram_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.tokenize(
        read_documents(spark, data_dir), word_tokenizer_path(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, after normalizing whitespace."""
    groups = exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS MATERIALIZED (
  SELECT row_number() OVER () AS number, doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
placed AS (SELECT number, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
  SELECT DISTINCT number, string_agg(word, ' ') OVER (PARTITION BY number ORDER BY place ROWS 4 PRECEDING) AS shingle
  FROM placed QUALIFY place >= least(n, 5)),
sizes AS (SELECT number, count(*) AS n FROM shingles GROUP BY ALL),
shared AS (
  SELECT a.number AS one, b.number AS other, count(*) AS n
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
  SELECT one, other FROM shared JOIN sizes a ON a.number = one JOIN sizes b ON b.number = other
  WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reach(number, reached) AS (
  SELECT number, doc_id FROM texts UNION SELECT other, reached FROM reach JOIN links ON one = number)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id,
  doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts JOIN reach USING (number) LEFT JOIN sizes USING (number) GROUP BY number, doc_id
"""


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, similarity: float = 0.85
) -> DataFrame:
    """Map each document to the smallest id in its connected component of near duplicates."""
    return near_dedup.find_near_duplicates(
        read_documents(spark, data_dir), similarity
    ).drop("identity")
