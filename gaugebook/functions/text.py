"""String helpers for normalising names and flags, and for formatting and parsing the error log's labelled text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mark an incident as planned, after trimming and upper-casing.
PLANNED_TRUE_VALUES = ("Y", "YES", "TRUE", "1")


def normalize_name(text: Column | str) -> Column:
    """Upper-case text and trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return F.upper(F.trim(text))


def normalize_or_null(text: Column | str) -> Column:
    """Normalise text, returning null if the result is empty."""
    return F.nullif(normalize_name(text), F.lit(""))


def planned_flag(text: Column | str) -> Column:
    """Return Y if the normalised text is in `PLANNED_TRUE_VALUES`, and N for anything else, including null."""
    return F.when(normalize_name(text).isin(*PLANNED_TRUE_VALUES), "Y").otherwise("N")


def concat_text(*parts: Column) -> Column:
    """Concatenate values of any type as strings, skipping nulls."""
    return F.concat_ws("", *(part.cast("string") for part in parts))


def format_labelled_text(columns: Mapping[str, str]) -> Column:
    """Format columns as ``label=value; label=value``, given a mapping of label to column name."""
    return F.concat_ws(
        "; ",
        *(
            concat_text(F.lit(f"{label}="), F.col(name))
            for label, name in columns.items()
        ),
    )


def parse_labelled_text(text: Column, labels: Sequence[str]) -> list[Column]:
    """Parse `format_labelled_text` output into one column per label, all null if the format does not match.

    A value ends at the first occurrence of the next label, so it may contain semicolons.
    """
    leading_groups = "".join(f"(?>(.*?); {label}=)" for label in labels[1:])
    pattern = rf"(?s)\A{labels[0]}={leading_groups}(.*)"
    return [
        F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group + 1))
        for group in range(len(labels))
    ]
