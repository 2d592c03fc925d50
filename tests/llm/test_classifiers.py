"""Test language identification and toxicity scoring on held-out texts. The languages and insults are synthetic."""

import subprocess
import sys
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from gaugebook.llm import language
from gaugebook.llm.language import (
    LanguageFilter,
    build_filter,
    fit_language_filter,
    identify_languages,
)
from gaugebook.llm.texts import split_words
from gaugebook.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    column,
    make_document,
    create_documents_df,
    create_labels_df,
    random_text,
    collect_records,
)

SYLLABLES = {
    f"l{lang_index:02}": [
        "".join(Random(lang_index * 50 + n).choices("abdegiklmnoprstuäж語", k=2))
        for n in range(12)
    ]
    for lang_index in range(11)
}


def random_sentence(random, lang, num_words=25):
    return " ".join(
        "".join(random.choices(SYLLABLES[lang], k=random.randrange(1, 4)))
        for _ in range(num_words)
    )


def test_ngrams_do_not_cross_word_boundaries():
    words = split_words(pa.array(["Abc 7 d e-f"]))
    counts = [
        np.bincount(word_indices, minlength=4)
        for _, word_indices in language._ngrams(words)
    ]
    assert np.transpose(counts).tolist() == [
        [3, 4, 3, 2],
        [0, 0, 0, 0],
        [1, 2, 1, 0],
        [2, 4, 2, 0],
    ]


def test_bloom_filter_has_no_false_negatives_and_estimates_false_positive_rates():
    random = np.random.default_rng(1)
    ngrams_by_lang = {
        lang_index: random.integers(0, 2**64, 2_000 * (lang_index + 1), np.uint64)
        for lang_index in range(10)
    }
    model = build_filter(list("abcdefghij"), ngrams_by_lang)
    for lang_index, ngrams in ngrams_by_lang.items():
        assert np.unpackbits(model.masks(ngrams), axis=1, bitorder="little")[
            :, lang_index
        ].all()
    false_positives = np.unpackbits(
        model.masks(random.integers(0, 2**64, 10**6, np.uint64)),
        axis=1,
        bitorder="little",
    )
    assert false_positives.mean(axis=0)[:10] == pytest.approx(
        model.false_positive_rates, rel=0.1, abs=3e-5
    )


def test_language_scores_correct_for_false_positives_in_saturated_filter():
    text = pa.array([random_sentence(Random(2), "l00", 400)])
    ngrams = np.unique(
        np.concatenate([hashes for hashes, _ in language._ngrams(split_words(text))])
    )
    model = build_filter(["crowded", "right"], {1: ngrams[::2]})
    model.cells[np.random.default_rng(2).random(len(model.cells)) < 0.88] |= 1
    assert language._identify(model, text)[0]["lang_pred"].as_py() == "crowded"
    model.false_positive_rates[0] = 0.88**language.PROBES
    assert language._identify(model, text)[0]["lang_pred"].as_py() == "right"


def test_language_identification_tolerates_label_noise_and_scores_full_text(spark):
    random = Random(3)
    train_rows = [
        (random_sentence(random, lang), lang if n else "l00")
        for lang in SYLLABLES
        for n in range(60)
    ]
    train_rows += [(None, "l01"), ("unlabelled", None), ("123", "digits")]
    model = fit_language_filter(
        create_documents_df(
            spark, [make_document(n, *row) for n, row in enumerate(train_rows)]
        ),
        40,
    )
    texts = [random_sentence(random, lang).upper() for lang in SYLLABLES]
    texts += [
        f"{random_sentence(random, 'l01', 2_000)} {random_sentence(random, 'l10', 9_000)}",
        None,
        "",
        "12 ́ ?",
        "ᚠᚢᚦ",
    ]
    predictions = collect_records(
        identify_languages(create_documents_df(spark, texts), model)
    )
    assert [row["lang_pred"] for row in predictions[:-1]] == [
        *SYLLABLES,
        "l10",
        "und",
        "und",
        "und",
    ]
    assert (
        min(row["score"] for row in predictions[:11])
        > 0.8
        > 0.2
        > max(row["score"] for row in predictions[12:])
    )
    assert predictions[-1]["lang_pred"] in SYLLABLES


def test_empty_training_data_gives_neutral_predictions(spark):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, ["some words"])
    assert column(
        identify_languages(docs_df, fit_language_filter(empty_df)), "lang_pred"
    ) == ["und"]
    assert column(
        score_toxicity(
            docs_df, fit_toxicity_model(docs_df, create_labels_df(spark, "toxic", []))
        ),
        "score",
    ) == [0.5]


def test_detecting_toxic_term_pairs_requires_feature_interactions(spark):
    random = Random(4)
    is_toxic = {
        ("vermin", "northers"): 1,
        ("vermin", "cellars"): 0,
        ("rotten", "northers"): 0,
    }
    is_toxic |= {("rotten", "cellars"): 1, ("kind", "folk"): 0, ("calm", "seas"): 0}
    cases = [pair for pair, _ in product(is_toxic, range(150))]
    train_df = create_documents_df(
        spark,
        [
            f"{random_text(random, 15)} {insult} {random_text(random, 15)} {group}"
            for insult, group in cases
        ],
    )
    labels_df = create_labels_df(spark, "toxic", [is_toxic[pair] for pair in cases])
    test_df = create_documents_df(
        spark, [f"{group}: {insult.upper()}!" for insult, group in is_toxic]
    )

    def compute_margin(rank):
        scores = column(
            score_toxicity(test_df, fit_toxicity_model(train_df, labels_df, rank=rank)),
            "score",
        )
        clean_scores, toxic_scores = (
            [s for s, label in zip(scores, is_toxic.values()) if label == target]
            for target in (0, 1)
        )
        return min(toxic_scores) - max(clean_scores)

    assert compute_margin(rank=4) > 0.8 and compute_margin(rank=0) < 0.1


def test_detects_single_insult_at_end_of_long_text_regardless_of_partitioning(spark):
    random = Random(5)
    insults = ["blockhead", "nitwit", "dimwit", "oaf"]
    texts = [
        f"{random_text(random, 80)} {' '.join(random.sample(insults, 2 * (n % 6 == 0)))}"
        for n in range(900)
    ]
    labels_df = create_labels_df(spark, "toxic", [int(n % 6 == 0) for n in range(900)])
    model, repartitioned_model = (
        fit_toxicity_model(
            create_documents_df(spark, texts, num_partitions),
            labels_df,
            max_examples=700,
        )
        for num_partitions in (1, 5)
    )
    assert np.array_equal(model.machine.weights, repartitioned_model.machine.weights)
    long_text = random_text(random, 200_000)
    test_df = create_documents_df(
        spark, [f"{long_text} Nitwit!", long_text, "", None, "loaf"]
    )
    assert column(score_toxicity(test_df, model), "predicted") == [1, 0, 0, 0, 0]


def test_models_can_be_unpickled_without_library_installed(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'gaugebook' not in sys.modules"
    pickled = cloudpickle.dumps([LanguageFilter, ToxicityModel])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
