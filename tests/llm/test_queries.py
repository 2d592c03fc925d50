"""Tests for the corpus queries and pipeline on sample, edge-case and empty data, using reference SQL where available."""

import math
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gaugebook.llm import queries
from gaugebook.sources.scratch import materialize
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import split_words

REFERENCE_SQL = {
    queries.near_duplicate_groups: queries.NEAR_DUPLICATES_SQL,
    queries.exact_duplicate_groups: queries.EXACT_DUPLICATES_SQL,
    queries.source_mix: queries.SOURCE_SIZES_SQL,
    queries.secret_findings: queries.SECRET_COUNTS_SQL,
    queries.quality_verdicts: queries.BASE_QUALITY_SQL,
}
QUERIES = [
    *REFERENCE_SQL,
    queries.document_languages,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.token_digests,
]
DATA_SETS = ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"]

parametrize_data_sets = pytest.mark.parametrize("data_set", DATA_SETS)


def parametrize_queries(query_fns):
    return pytest.mark.parametrize("query", query_fns, ids=lambda query: query.__name__)


def every_stage(spark, data_dir):
    """Return the input documents and the output of each pipeline stage, in order, as Arrow tables."""
    results = [queries.read_documents(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return [df.toArrow() for df in results]


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Run all jobs in a thread pool and yield a result lookup. One job alone leaves most cores idle on data this small."""

    def run_job(job, data_dir):
        return (
            job(spark, data_dir)
            if job is every_stage
            else job(spark, data_dir).toArrow()
        )

    pool = ThreadPoolExecutor(max_workers=4)
    cases = [(job, name) for job in (every_stage, *QUERIES) for name in DATA_SETS]
    futures = {
        (job, name): pool.submit(run_job, job, request.getfixturevalue(name))
        for job, name in cases
    }
    yield lambda job, data_set="sample_dir": futures[job, data_set].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(request, data_set):
    return request.getfixturevalue(data_set)


def load_ground_truth(data_dir, table, column_name):
    return dict(
        zip(
            *run_sql(f"SELECT doc_id, {column_name} FROM {table}", data_dir)
            .to_pydict()
            .values()
        )
    )


@parametrize_data_sets
@parametrize_queries(QUERIES)
def test_query_returns_one_complete_row_per_document(
    result_of, query, data_set, data_dir
):
    actual = result_of(query, data_set)
    assert Counter(actual["doc_id"].to_pylist()) == Counter(
        run_sql("FROM documents", data_dir)["doc_id"].to_pylist()
    )
    values = [
        value
        for row in actual.to_pylist()
        if row["doc_id"] not in (None, 50)
        for value in row.values()
    ]
    assert None not in values and all(
        math.isfinite(value) for value in values if isinstance(value, float)
    )
    assert actual.schema.types == result_of(query).schema.types


@parametrize_data_sets
@parametrize_queries(REFERENCE_SQL)
def test_query_matches_reference_sql(result_of, query, data_set, data_dir):
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    assert_same_rows(result_of(query, data_set).select(expected.schema.names), expected)


def test_language_detection_is_accurate_on_held_out_documents(result_of, sample_dir):
    rows = result_of(queries.document_languages).to_pylist()
    languages = load_ground_truth(sample_dir, "documents", "lang")
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row["lang_pred"] == languages[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_toxicity_classifier_detects_held_out_toxic_documents_with_few_false_positives(
    result_of, sample_dir
):
    rows = result_of(queries.toxicity_scores).to_pylist()
    labels = load_ground_truth(sample_dir, "labels", "toxic")
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    assert (
        confusion_matrix[1, 1] > 1.5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_quality_rules_reject_low_quality_and_keep_high_quality_documents(
    result_of, sample_dir
):
    rows = result_of(queries.quality_verdicts).to_pylist()
    labels = load_ground_truth(sample_dir, "labels", "quality")
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["kept"])
        for row in rows
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
        and confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(result_of):
    rows = [
        row
        for row in result_of(queries.language_model_scores).to_pylist()
        if row["held_out"]
    ]
    assert (
        sum(row["base_score"] for row in rows) < sum(row["score"] for row in rows) < 0
    )


@parametrize_data_sets
def test_each_pipeline_stage_produces_expected_output(result_of, data_set):
    *tables, encoded = result_of(every_stage, data_set)
    assert all(table.schema.equals(tables[0].schema) for table in tables)
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        [(row["doc_id"], row["text"] or "") for row in table.to_pylist()]
        for table in tables
    )
    assert (
        Counter(raw)
        >= Counter(non_toxic)
        >= Counter(exact_deduped)
        >= Counter(near_deduped)
    )
    if data_set == "sample_dir":
        assert (
            len(raw)
            > len(non_toxic)
            > len(exact_deduped)
            > len(near_deduped)
            > 0.7 * len(raw)
        )

    def normalize_texts(rows):
        return [re.sub(r"[\x20\x09-\x0D]+", " ", text) for _, text in rows]

    assert sorted(normalize_texts(exact_deduped)) == sorted(
        set(normalize_texts(non_toxic))
    )
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows)
        for rows in (near_deduped, mixed)
    )
    assert (
        abs(words_after - words_before) <= len(set(tables[0]["source"].to_pylist())) / 2
    )
    tokenizer = Tokenizer.from_file(queries.word_tokenizer_path())
    assert Counter(
        (row["doc_id"], *row["ids"]) for row in encoded.to_pylist()
    ) == Counter(
        (doc_id, *tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in mixed
    )


def test_end_to_end_run_matches_stage_by_stage_output(spark, result_of, sample_dir):
    sort_keys = [("doc_id", "ascending"), ("n_tokens", "ascending")]
    assert corpus_pipeline.run(spark, sample_dir).toArrow().sort_by(
        sort_keys
    ) == result_of(every_stage)[-1].sort_by(sort_keys)
