"""Licence scanning for file trees, using only built-in Spark SQL functions.

In-file notices and whole licence files are matched against templates by TF-IDF cosine similarity.
A file that declares no licence inherits it from the licence file in its nearest ancestor directory.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.llm.joins import with_group_totals
from gaugebook.llm.license_templates import CONTAINED_IN_OTHERS, standard_templates
from gaugebook.llm.texts import sanitize_text
from gaugebook.operators.merge import broadcast_if_small
from gaugebook.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[a-z0-9.-]+|\.(txt|md|rst|lesser))?\z"
)
# Every notice contains one of these keywords (case-insensitive). Passages without one are skipped.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "gpl",
    "cc by",
    "cc0",
)

_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"\n|(?<=[.!?])(?<!\b[vV]\.)\s"
_TERM_PATTERN = r"\p{L}++|\d++(?:\.\d++)?"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.7
) -> DataFrame:
    """Detect the licence of each (``doc_id``, ``path``, ``text``) row. Paths are relative and slash-separated.

    Returns ``doc_id``, ``path``, ``license``, the match's ``cosine`` similarity, the ``license_path`` of the declaring
    file, and ``origin``: ``license_file``, ``notice``, ``inherited`` or ``none`` (with null licence columns).

    - Each text takes its best match, with ties broken by identifier. Licences in `CONTAINED_IN_OTHERS` rank last.
    - A licence file that matches no template is `UNRECOGNISED`. It still overrides licences in ancestor directories.
    - If a directory has several licence files, the best match is used, with ties broken by path.
    - A null text declares no licence, a null path inherits none, and duplicate rows get the same result.
    """
    templates = (
        standard_templates(files.sparkSession) if templates is None else templates
    )
    is_license_file = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    parsed_df = materialize(
        files.select("doc_id", "path", sanitize_text("text").alias("text")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "path",
            is_license_file.alias("is_license_file"),
            _extract_passages(F.col("text"), is_license_file).alias("passages"),
        )
    )
    passages_df = parsed_df.select(
        "row", F.posexplode("passages").alias("passage", "text")
    )
    declared_df = materialize(
        parsed_df.drop("passages")
        .join(_best_matches(passages_df, templates, min_cosine), "row", "left")
        .withColumn(
            "license",
            F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNISED)),
        )
    )
    has_license = F.col("license").isNotNull()
    declared_license = F.when(
        has_license, F.struct("license", "cosine", F.col("path").alias("license_path"))
    )
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(has_license, "notice")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        declared_df.join(_inherit_licenses(declared_df), "row", "left")
        .select(
            "doc_id",
            "path",
            F.coalesce(declared_license, "inherited").alias("grant"),
            origin.alias("origin"),
        )
        .select("doc_id", "path", "grant.*", "origin")
    )


def _has_license_keyword(text: Column) -> Column:
    return text.rlike(
        f"(?i)(?=[{''.join(sorted({kw[0] for kw in LICENSE_KEYWORDS}))}])(?:{'|'.join(LICENSE_KEYWORDS)})"
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract candidate passages with a licence keyword: any paragraph or sentence, plus a licence file's full text."""
    full_text = F.array(F.when(is_license_file, text).otherwise(""))
    candidates = F.concat(
        full_text, F.split(text, _PARAGRAPH_BREAK), F.split(text, _SENTENCE_BREAK)
    )
    return F.when(
        _has_license_keyword(text),
        F.array_distinct(F.filter(candidates, _has_license_keyword)),
    )


def _term_frequencies(df: DataFrame, *keys: str) -> DataFrame:
    """Compute sparse term vectors, with one row per key and ``term`` holding the sublinear term frequency ``tf``."""
    terms_df = df.select(
        *keys,
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)).alias(
            "term"
        ),
    )
    return terms_df.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _best_matches(
    passages_df: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the ``license`` and ``cosine`` similarity of each ``row``'s best-matching passage.

    IDF is computed over the template licences, so a match does not depend on the rest of the corpus.
    Passages are joined to templates only on shared terms, through an inverted index.
    """
    n_licenses = templates.select("license").distinct().count()
    vectors_df = _term_frequencies(
        templates.withColumn("template", F.xxhash64("text")).distinct(),
        "license",
        "template",
    )
    idf = 1 + F.log(
        (1 + n_licenses)
        / (1 + F.size(F.collect_set("license").over(Window.partitionBy("term"))))
    )
    l2_norm = F.sqrt(
        F.sum((F.col("tf") * F.col("idf")) ** 2).over(
            Window.partitionBy("license", "template")
        )
    )
    inverted_index_df = materialize(
        vectors_df.withColumn("idf", idf)
        .withColumn("template_weight", F.col("tf") * F.col("idf") / l2_norm)
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("license", "template", "template_weight")).alias(
                "postings"
            )
        )
    )
    n_postings = inverted_index_df.agg(F.sum(F.size("postings"))).first()[0] or 0

    weight = F.col("tf") * F.coalesce("idf", F.lit(1 + math.log(1 + n_licenses)))
    similarities_df = (
        _term_frequencies(passages_df.repartition("row"), "row", "passage")
        .join(broadcast_if_small(inverted_index_df, n_postings), "term", "left")
        .withColumn(
            "weight",
            weight
            / F.sqrt(F.sum(weight**2).over(Window.partitionBy("row", "passage"))),
        )
        .select("row", "passage", "weight", F.inline("postings"))
        .groupBy("row", "passage", "license", "template")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("template_weight")), 9).alias(
                "cosine"
            )
        )
    )
    fallback_rank = F.array_position(F.lit(list(CONTAINED_IN_OTHERS)), F.col("license"))
    sort_key = F.struct(fallback_rank, -F.col("cosine"), "license")
    best_match = F.min_by(F.struct("license", "cosine"), sort_key).alias("best")
    return (
        similarities_df.filter(F.col("cosine") >= min_cosine)
        .groupBy("row")
        .agg(best_match)
        .select("row", "best.*")
    )


def _inherit_licenses(declared_df: DataFrame) -> DataFrame:
    """For each ``row`` without a declared licence, return the licence from its nearest ancestor licence file.

    Every ancestor directory is looked up. The join is salted because top-level directories hold most of the files.
    """
    path_parts = F.array_remove(F.array_remove(F.split("path", "/"), ""), ".")
    depths = F.sequence(F.lit(0), F.greatest(F.size("names") - 1, F.lit(0)))
    ancestors = F.transform(
        depths, lambda depth: F.array_join(F.slice("names", 1, depth), "/")
    )
    paths_df = declared_df.withColumn("names", path_parts)
    undeclared_df = paths_df.filter(F.col("license").isNull()).select(
        "row", F.posexplode(ancestors).alias("depth", "folder")
    )
    license_files_df = paths_df.filter("is_license_file").select(
        F.element_at(ancestors, -1).alias("folder"),
        F.struct("license", "cosine", F.col("path").alias("license_path")).alias(
            "grant"
        ),
        F.struct(-F.zeroifnull("cosine"), "path", "license").alias("preference"),
    )
    matched_df = with_group_totals(
        undeclared_df.unionByName(license_files_df, allowMissingColumns=True),
        ["folder"],
        "row",
        {"best": F.min_by("grant", "preference")},
        having=F.col("best").isNotNull(),
    )
    return (
        matched_df.dropna(subset="row")
        .groupBy("row")
        .agg(F.max_by("best", "depth").alias("inherited"))
    )
