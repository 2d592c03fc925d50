"""Test byte-pair encoding against a naive implementation and the ``tokenizers`` package."""

import json
import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugebook.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    collect_records,
)


def apply_merges_naive(symbols, merges):
    while candidates := [
        (merges[pair], index)
        for index, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]:
        (_, merged), index = min(candidates)
        symbols = [*symbols[:index], merged, *symbols[index + 2 :]]
    return symbols


def test_merge_symbols_matches_naive_implementation():
    random = Random(1)
    for _ in range(500):
        pairs = [
            (random.randrange(3 + rank // 2), random.randrange(3 + rank // 2))
            for rank in range(20)
        ]
        merges = {
            pair: (rank, 3 + rank)
            for rank, pair in enumerate(random.sample(pairs, len(pairs)))
        }
        symbols = random.choices(range(3), k=random.randrange(30))
        assert bpe.merge_symbols(list(symbols), merges) == apply_merges_naive(
            symbols, merges
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_and_decoded_text_match_tokenizers_package(spark, monkeypatch, name):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 50)
    random = Random(2)
    alphabet = [
        chr(code_point)
        for code_point in (
            *range(0x3100),
            *range(0x1D400, 0x1FB00),
            *range(0xE000, 0x10000),
        )
    ]
    fragments = [
        *"aAsS' \n.1̣́Σİ ",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(random.choices(pool, k=60))
            for pool in (alphabet, fragments)
            for _ in range(400)
        ),
    ]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    reference_tokenizer = Tokenizer.from_file(path)
    tokenized_df = bpe.tokenize(create_documents_df(spark, texts), path)
    for text, row in zip(texts, collect_records(tokenized_df), strict=True):
        assert (
            row["ids"]
            == reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == reference_tokenizer.decode(
            row["ids"], skip_special_tokens=False
        )


def test_byte_level_tokenizer_round_trips_text(spark):
    tokenizer = bpe.BpeTokenizer(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    ids_with_invalid_prefix = F.concat(
        F.lit([-1, None, 10**6]), tokenizer.encode("text")
    )
    encoded_df = create_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
        "ids", F.when(F.col("text").isNotNull(), ids_with_invalid_prefix)
    )
    assert column(encoded_df.withColumn("back", tokenizer.decode("ids")), "back") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_token_digests_match_reference_ids_and_decoded_text(spark, small_dir):
    reference_tokenizer = Tokenizer.from_file(queries.word_tokenizer_path())
    texts = column(queries.read_documents(spark, small_dir), "text")
    for text, row in zip(
        texts, collect_records(queries.token_digests(spark, small_dir)), strict=True
    ):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (
                " ".join(map(str, ids)),
                reference_tokenizer.decode(ids, False),
            )
        )
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids),
            *digests,
        )


def test_rejects_tokenizer_file_with_unsupported_options(spark, tmp_path):
    spec = json.loads(Path(queries.word_tokenizer_path()).read_text(encoding="utf-8"))
    (tmp_path / "fallback.json").write_text(
        json.dumps(spec | {"model": {"type": "BPE", "byte_fallback": True}})
    )
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.BpeTokenizer(spark, str(tmp_path / "fallback.json"))
