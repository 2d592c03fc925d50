"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

Merging is implemented here with a priority queue over a doubly linked list. Normalization and pre-tokenization
are delegated to the ``tokenizers`` package, so they use the Unicode tables that the file was built for.
Latin-script words take a vectorized fast path instead, after a check that it matches the file's rules.
"""

import json
import re
from array import array
from collections.abc import Callable, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.llm.texts import (
    Words,
    expand_words,
    map_texts,
    lengths_to_offsets,
    split_words,
    to_struct_array,
)

# Each worker caches the ids of up to twice this many words, none longer than MAX_CACHED_WORD_LENGTH (about 65 MB).
CACHED_WORDS = 200_000
MAX_CACHED_WORD_LENGTH = 40

# The usual split pattern of lowercasing word tokenizers, and the characters on which Unicode tables may disagree.
_PRETOKENIZE_PATTERN = r"'(?:s|t|re|ve|m|ll|d)|\pL+|\pN|[^\pL\pN]+"
_NON_LATIN_PATTERN = "[^!-~¡-įı-ſ]"
_TOMBSTONE = -1


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply merges, given as ``(left, right): (rank, merged)``, lowest rank first, breaking ties left to right.

    The heap uses lazy deletion: stale entries are skipped when popped, so a word of n symbols takes
    O(n log n) time. ``symbols`` is mutated in place and should not be reused.
    """
    end = len(symbols)
    heap = [
        (merges[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]
    heapify(heap)
    prev_links = list(range(-1, end))
    next_links = list(range(1, end + 1))
    while heap:
        merge, left = heappop(heap)
        right = next_links[left]
        if right == end or merges.get((symbols[left], symbols[right])) != merge:
            continue
        merged = symbols[left] = merge[1]
        symbols[right] = _TOMBSTONE
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if prev_index >= 0 and (merge := merges.get((symbols[prev_index], merged))):
            heappush(heap, (merge, prev_index))
        if next_index < end and (merge := merges.get((merged, symbols[next_index]))):
            heappush(heap, (merge, left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class BpeTokenizer:
    """Column functions that encode and decode as the ``tokenizers`` package does with the same file.

    No special tokens are added, and nothing is truncated or padded. The file is read on the driver and
    broadcast; its size does not depend on the corpus. A file with unsupported options raises `ValueError`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tables = spark.sparkContext.broadcast(
            _build_lookup_tables(json.loads(Path(path).read_text(encoding="utf-8")))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids. Null or empty text returns an empty array."""
        tables = self._tables
        return map_texts(
            lambda texts: _get_codec(tables.value).encode(texts), text, "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, including special tokens. Null returns an empty string, and unknown ids are skipped."""
        tables = self._tables

        def decode(id_lists: pa.Array) -> pa.Array:
            return _get_codec(tables.value).decode(id_lists)

        valid_ids = F.filter(
            F.coalesce(ids, F.array()),
            lambda token_id: token_id.between(0, len(tables.value["strings"]) - 1),
        )
        return F.arrow_udf(decode, "string")(valid_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single Python UDF call, returning a struct of ``ids`` and ``decoded``."""
        tables = self._tables

        def round_trip(texts: pa.Array) -> pa.Array:
            codec = _get_codec(tables.value)
            ids = codec.encode(texts)
            return to_struct_array(ids=ids, decoded=codec.decode(ids))

        return map_texts(round_trip, text, "ids array<int>, decoded string")


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and ``decoded`` text, without a shuffle.

    Null or empty text has no ids and decodes to an empty string. Duplicate rows are encoded separately.
    """
    tokenizer = BpeTokenizer(docs.sparkSession, tokenizer_path)
    return docs.select("doc_id", tokenizer.round_trip("text").alias("tokens")).select(
        "doc_id", "tokens.*"
    )


def _build_lookup_tables(spec: dict) -> dict:
    """Validate a tokenizer spec and build the workers' lookup tables as plain Python values."""
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    decoder = (spec["decoder"] or {}).get("type")
    model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [option for option in model_options if model.get(option)]
    unsupported += [
        option
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
        if token[option]
    ]
    unsupported += [
        "normalized"
        for token in added_tokens
        if token["normalized"] and spec["normalizer"]
    ]
    unsupported += [
        kind
        for kind in (model.get("type"), decoder)
        if kind not in (None, "BPE", "ByteLevel")
    ]
    if unsupported:
        raise ValueError(
            f"The tokenizer file needs what is not supported: {', '.join(unsupported)}"
        )

    vocabulary = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    id_to_token = {
        token_id: token for token, token_id in (vocabulary | special_tokens).items()
    }
    return {
        "splitter": json.dumps(
            spec
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        ),
        "vocabulary": vocabulary,
        "special": special_tokens,
        "merges": {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        },
        "word_end": model.get("end_of_word_suffix") or "",
        "strings": [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ],
        "decodes_bytes": decoder == "ByteLevel",
    }


def _get_codec(tables: dict) -> "_Codec":
    """Get or create the worker's codec. It is stored in the broadcast value so later tasks can reuse its cache."""
    if "codec" not in tables:
        tables["codec"] = _Codec(tables)
    return tables["codec"]


class _Codec:
    """Encodes and decodes Arrow arrays inside a task."""

    def __init__(self, tables: dict):
        splitter = tokenizers.Tokenizer.from_str(tables["splitter"])
        self._normalizer = splitter.normalizer
        self._pre_tokenizer = splitter.pre_tokenizer
        self._vocabulary = tables["vocabulary"]
        self._special = tables["special"]
        self._merges = tables["merges"]
        self._word_end = tables["word_end"]
        self._decodes_bytes = tables["decodes_bytes"]
        special_tokens = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._unusual = re.compile(
            "|".join([_NON_LATIN_PATTERN, *map(re.escape, special_tokens)])
        )
        self._alphabet = _byte_alphabet()
        self._strings = pa.array(
            self._as_bytes(tables["strings"])
            if self._decodes_bytes
            else tables["strings"]
        )
        self._works_by_word = self._agrees_on_parts()
        self._recent, self._older = {}, {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts. If the tokenizer supports the fast path, each distinct word part is encoded once."""
        if not self._works_by_word:
            encode_pretoken = partial(self._remember, encode=self._encode_unit)
            return _to_list_array(
                [self._encode_text(text, encode_pretoken) for text in texts.to_pylist()]
            )
        words = split_words(texts)
        parts = self._parts_of(words.distinct)
        distinct_parts = parts.distinct.to_numpy(zero_copy_only=False)
        ids = [
            self._recent.get(part) or self._remember(part, self._encode_part)
            for part in distinct_parts
        ]
        return expand_words(words, expand_words(parts, _to_list_array(ids)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Look up and concatenate the token strings, separated by spaces if the tokenizer has no decoder."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self._strings.take(ids.values))
        if not self._decodes_bytes:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(tokens, b"").to_pylist()
            ],
            pa.string(),
        )

    def _parts_of(self, words: pa.Array) -> Words:
        """Lowercase Latin-script words and split them with `_PRETOKENIZE_PATTERN`. Other words pass through unsplit."""
        is_fast_path = pc.invert(pc.match_substring_regex(words, self._unusual.pattern))
        lowercased = pc.if_else(is_fast_path, pc.utf8_lower(words), words)
        needs_split = pc.and_not(is_fast_path, pc.utf8_is_alpha(lowercased))
        delimited = pc.replace_substring_regex(
            lowercased.filter(needs_split), _PRETOKENIZE_PATTERN, r"\0 "
        )
        return split_words(pc.replace_with_mask(lowercased, needs_split, delimited))

    def _agrees_on_parts(self) -> bool:
        """Check whether `_parts_of` matches the file's normalizer and pre-tokenizer on every Latin character."""
        latin_chars = (
            char
            for char in map(chr, range(0x180))
            if not re.match(_NON_LATIN_PATTERN, char)
        )
        words = [
            f"{char}{char}a{char}1{char}.'{char}'S't'Re've'm'll'd"
            for char in latin_chars
        ]
        parts = self._parts_of(pa.array(words))
        expected = [
            self._in_alphabet(part)
            for part in parts.distinct.take(parts.codes).to_pylist()
        ]
        return self._split(" \t\n\v\f\r".join(words)) == expected and not re.search(
            r"\s", "".join(self._special)
        )

    def _encode_part(self, part: str) -> bytes:
        is_pretoken = not self._unusual.search(part)
        return (
            self._encode_unit(self._in_alphabet(part))
            if is_pretoken
            else self._encode_text(part, self._encode_unit)
        )

    def _encode_text(self, text: str, encode_pretoken: Callable[[str], bytes]) -> bytes:
        ids = []
        for index, segment in enumerate(self._special_pattern.split(text)):
            ids += (
                [array("i", [self._special[segment]])]
                if index % 2
                else map(encode_pretoken, self._split(segment))
            )
        return b"".join(ids)

    def _split(self, text: str) -> list[str]:
        """Normalize text and split it into pre-tokens. Merges never cross pre-token boundaries."""
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        pretokens = (
            self._pre_tokenizer.pre_tokenize_str(text)
            if self._pre_tokenizer
            else [(text, None)]
        )
        return [pretoken for pretoken, _ in pretokens if pretoken]

    def _encode_unit(self, pretoken: str) -> bytes:
        symbols = map(
            self._vocabulary.get, [*pretoken[:-1], pretoken[-1] + self._word_end]
        )
        return array(
            "i",
            merge_symbols(
                [symbol for symbol in symbols if symbol is not None], self._merges
            ),
        ).tobytes()

    def _remember(self, text: str, encode: Callable[[str], bytes]) -> bytes:
        """Encode text using a two-generation cache that retains recently used words."""
        ids = self._recent.get(text) or self._older.get(text) or encode(text)
        if len(text) <= MAX_CACHED_WORD_LENGTH:
            if len(self._recent) >= CACHED_WORDS:
                self._recent, self._older = {}, self._recent
            self._recent[text] = ids
        return ids

    def _in_alphabet(self, text: str) -> str:
        return (
            text
            if text.isascii()
            else text.encode().decode("latin-1").translate(self._alphabet)
        )

    def _as_bytes(self, strings: list[str]) -> list[bytes]:
        char_to_byte = {char: byte for byte, char in self._alphabet.items()}
        return [
            (
                bytes(map(char_to_byte.get, text))
                if char_to_byte.keys() >= set(text)
                else text.encode()
            )
            for text in strings
        ]


def _byte_alphabet() -> dict[int, str]:
    """Build the byte-to-Unicode mapping: printable bytes map to themselves, and the rest to U+0100 onward."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {byte: chr(byte) for byte in printable} | {
        byte: chr(0x100 + n) for n, byte in enumerate(non_printable)
    }


def _to_list_array(packed_ids: list[bytes]) -> pa.ListArray:
    byte_offsets = lengths_to_offsets(
        np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
    )
    return pa.ListArray.from_arrays(
        byte_offsets // 4, np.frombuffer(b"".join(packed_ids), np.int32)
    )
