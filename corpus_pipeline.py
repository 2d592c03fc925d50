"""Build training tokens from raw documents: filter toxic text, deduplicate, mix sources and tokenize.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Its result is
materialized in the shared scratch directory, so losing an executor never recomputes an earlier stage. All stages accept
nulls in any column, duplicate rows, extra columns and empty tables; see `gaugebook.llm` for how each case is handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.llm import queries
from gaugebook.llm.bpe import BpeTokenizer
from gaugebook.llm.exact_dedup import drop_exact_duplicates
from gaugebook.llm.mixing import mix_documents
from gaugebook.llm.near_dedup import drop_near_duplicates
from gaugebook.llm.texts import limit_arrow_batch_size
from gaugebook.llm.toxicity import drop_toxic, fit_toxicity_model
from gaugebook.session import build_session
from gaugebook.sources.scratch import materialize, temporary_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the dataset's labelled documents."""
    limit_arrow_batch_size(spark)
    model = fit_toxicity_model(
        queries.read_documents(spark, data_dir), queries.read_labels(spark, data_dir)
    )
    return drop_toxic(docs, model)


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest id."""
    limit_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, linked by similarity >= 0.8 over five-word shingles."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents so that every source meets its word budget, returning one row per repetition."""
    return mix_documents(docs, queries.STANDARD_MIX)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, returning its id, language, source, token ``ids``, token count and decoded-text hash."""
    limit_arrow_batch_size(spark)
    tokens = BpeTokenizer(spark, queries.word_tokenizer_path()).round_trip("text")
    return docs.select("doc_id", "lang", "source", tokens.alias("tokens")).select(
        "doc_id",
        "lang",
        "source",
        "tokens.ids",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the output of the final stage."""
    docs = queries.read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_set", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the tokens")
    options = parser.parse_args()
    spark = build_session()
    with temporary_scratch(spark):
        run(spark, options.data_set).write.parquet(options.output)


if __name__ == "__main__":
    main()
