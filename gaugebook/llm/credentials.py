"""Secret scanning that uses corpus-wide counts to distinguish leaked credentials from examples.

A key from a tutorial appears in the repositories of many owners, while a leaked key has a single owner, however often
that owner repeats it. Each candidate is therefore hashed, and distinct repositories and owners are counted per hash.
The raw values are never shuffled, stored or returned.
"""

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.llm.joins import with_group_totals
from gaugebook.llm.texts import map_texts
from gaugebook.sources.scratch import materialize


class Detector(NamedTuple):
    """A regex whose last group (or whole match, if none) is the value. Values shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    min_length: int


# Matches from these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", 20),
    Detector("hex", r"[0-9a-f]{24,}", 24),
)
# Higher-recall detectors. A match is reported only if classified as live and not fully covered by earlier matches.
WIDE_DETECTORS = (
    Detector("url", r"://[^\s:/@]+:([^\s:/@]+)@", 6),
    Detector("bearer", r"Bearer +([A-Za-z0-9+/_.=~-]{16,})", 16),
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}",
        20,
    ),
    Detector("random", r"[A-Za-z0-9+_-]{24,}={0,2}", 24),
)
KINDS = tuple(detector.kind for detector in BASE_DETECTORS + WIDE_DETECTORS)
BASE_KINDS = KINDS[: len(BASE_DETECTORS)]

# Common placeholders for real credentials.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|password|xxxx|\$\{|<.*>"
MIN_BITS_PER_CHARACTER = 2.5
# Random strings switch often between digits, lowercase and uppercase letters. Words and identifiers rarely do.
MIN_CLASS_CHANGES = 0.4

_CANDIDATE_TYPE = "array<struct<start: int, order: int, end: int, value_sha256: string, looks_live: boolean>>"


def scan_secrets(
    docs: DataFrame,
    repository: Column | str,
    owner: Column | str,
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Scan for secrets and return each row's ``doc_id`` and ``findings``, sorted by start and then in `KINDS` order.

    A finding has a ``kind``, the ``start`` and exclusive ``end`` of its whole match in code points, the
    ``value_sha256``, the counts of ``repositories`` and ``owners`` that contain the value, and a ``verdict``:

    - ``example`` if it appears across at least ``example_owners`` owners and ``example_repositories`` repositories;
    - otherwise ``live`` if it has high entropy and contains no known placeholder, or ``placeholder`` if not.

    Repositories are identified by owner and name, with null counted as a distinct value. Duplicate rows get the same
    findings and do not affect the counts. Text that is null, empty or free of secrets gets an empty list.
    """
    scanned = materialize(
        docs.select(
            "doc_id",
            F.xxhash64(owner).alias("owner"),
            F.xxhash64(F.xxhash64(owner), repository).alias("repository"),
            map_texts(_find_candidates, "text", _CANDIDATE_TYPE).alias("candidates"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    with_counts = with_group_totals(
        scanned.select("row", "owner", "repository", F.inline("candidates")),
        ["value_sha256"],
        "row",
        {
            "repositories": F.count_distinct("repository"),
            "owners": F.count_distinct("owner"),
        },
    )
    is_example = (F.col("owners") >= example_owners) & (
        F.col("repositories") >= example_repositories
    )
    classified = with_counts.withColumns(
        {
            "kind": F.lit(list(KINDS))[F.col("order")],
            "verdict": F.when(is_example, "example")
            .when(F.col("looks_live"), "live")
            .otherwise("placeholder"),
        }
    )
    finding = F.struct(
        "kind", "start", "end", "value_sha256", "repositories", "owners", "verdict"
    ).alias("finding")
    findings = (
        classified.filter(
            F.col("kind").isin(*BASE_KINDS) | (F.col("verdict") == "live")
        )
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "order", finding)))[
                "finding"
            ].alias("findings")
        )
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _find_candidates(texts: pa.Array) -> pa.Array:
    """Find candidate secrets, prefiltering with Arrow's regex engine so only matching texts are searched for spans."""
    candidates = [[] for _ in range(len(texts))]
    coverage_masks: dict[int, bytearray] = {}
    for order, detector in enumerate(BASE_DETECTORS + WIDE_DETECTORS):
        pattern = re.compile(detector.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        ).to_pylist():
            text = texts[row].as_py()
            mask = coverage_masks.setdefault(row, bytearray(len(text)))
            for match in pattern.finditer(text):
                (start, end), value = match.span(), match[pattern.groups]
                if (
                    len(value) < detector.min_length
                    or detector.kind == "random"
                    and not _looks_random(value)
                ):
                    continue
                if detector.kind in BASE_KINDS or 0 in mask[start:end]:
                    mask[start:end] = b"\1" * (end - start)
                    candidates[row].append(
                        (
                            start,
                            order,
                            end,
                            hashlib.sha256(value.encode()).hexdigest(),
                            _is_live(value),
                        )
                    )
    fields = {
        "start": "int32",
        "order": "int32",
        "end": "int32",
        "value_sha256": "string",
        "looks_live": "bool",
    }
    return pa.array(candidates, pa.list_(pa.struct(fields)))


def _looks_random(value: str) -> bool:
    runs = re.findall(r"[0-9]+|[a-z]+|[A-Z]+", value)
    has_all_classes = all(
        any(map(predicate, runs))
        for predicate in (str.isdigit, str.islower, str.isupper)
    )
    return has_all_classes and len(runs) >= MIN_CLASS_CHANGES * len(value)


def _is_live(value: str) -> bool:
    entropy = -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )
    return entropy >= MIN_BITS_PER_CHARACTER and not re.search(
        PLACEHOLDER_PATTERN, value
    )
