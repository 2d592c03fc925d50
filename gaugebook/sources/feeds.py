"""Read and parse the raw CSV feeds.

A feed file is UTF-8 text with a header line and one record per line. Spark's CSV source would repair or
drop malformed lines without reporting their line numbers. Files are therefore split into lines first, and only
well-formed lines are parsed, using the staging table's all-string schema.
"""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gaugebook.functions.conditions import any_of, first_match
from gaugebook.operators.constraints import is_too_long
from gaugebook.operators.merge import union_all
from gaugebook.schema import FEEDS, record_columns, record_names
from gaugebook.sources.landing import chunk_line_offset, with_original_file_names
from gaugebook.sources.scratch import materialized

# Matches a quoted field (with quotes escaped by doubling) or a field that does not start with a quote.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

# Identifies an input split: the byte range of a file that one task reads sequentially.
SPLIT_KEY = ["feed", "file_path", "split_start"]


def read_feed_lines(
    reader: DataFrameReader | DataStreamReader, folders: Mapping[str, str]
) -> DataFrame:
    """Read the lines of every file under each feed's folder, using ``spark.read`` or ``spark.readStream``."""
    return union_all(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
            F.lit(feed).alias("feed"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line_text"),
        )
        for feed, folder in folders.items()
    )


@contextmanager
def parsed_feed_lines(lines: DataFrame, feeds: Collection[str]) -> Iterator[DataFrame]:
    """Parse and number the output of `read_feed_lines`, dropping headers and empty lines.

    Every row has ``feed``, ``file_name`` and ``line_no``. A rejected line has a ``reason`` and its
    ``line_text``. A valid line has its fields in a struct named after its feed, and a ``record_no`` that
    numbers the feed's valid lines from 1, ordered by file name and line number.

    Numbering does not sort the lines. Each task assigns ids as it reads, and the ids are then offset by the
    totals of the preceding splits, so even a very large file is processed in parallel.
    """
    is_header = (F.col("split_start") == 0) & (
        F.col("line_id") == F.col("first_line_id")
    )
    is_empty = F.col("record_id").isNull() & F.col("reason").isNull()
    with materialized(_parse_lines(lines, feeds)) as parsed, materialized(
        _split_offsets(parsed)
    ) as offsets:
        yield (
            parsed.join(offsets, SPLIT_KEY)
            .filter(~is_header & ~is_empty)
            .select(
                "feed",
                "file_name",
                (F.col("line_id") + F.col("line_shift")).alias("line_no"),
                (F.col("record_id") + F.col("record_shift")).alias("record_no"),
                "reason",
                "line_text",
                *feeds,
            )
        )


def select_feed_records(parsed: DataFrame, feed: str) -> DataFrame:
    """Return one feed's valid lines, with their fields flattened into columns."""
    valid = parsed.filter((F.col("feed") == feed) & F.col("reason").isNull())
    return valid.select(
        "file_name",
        "line_no",
        "record_no",
        *(f"{feed}.{name}" for name in record_names(FEEDS[feed])),
    )


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that cannot be staged, each with its reject reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "feed", "line_text", "reason"
    )


def _parse_lines(lines: DataFrame, feeds: Collection[str]) -> DataFrame:
    """Add the parsed fields or a reject ``reason`` to each line.

    Within a split, ``line_id`` increments for every line and ``record_id`` only for valid lines.
    """
    text = F.col("line_text")
    too_long = (
        is_too_long(F.col(feed)[column.name], column)
        for feed in feeds
        for column in record_columns(FEEDS[feed])
    )
    reason = first_match(
        {
            "MALFORMED_LINE": ~any_of(F.col(feed).isNotNull() for feed in feeds),
            "FIELD_TOO_LONG": any_of(too_long),
        }
    )
    is_valid = (text != "") & F.col("reason").isNull()
    return (
        lines.withColumn(
            "line_text",
            F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
                text
            ),
        )
        .withColumns(
            {
                feed: F.when(F.col("feed") == feed, _parse_record(text, feed))
                for feed in feeds
            }
        )
        .withColumn("reason", F.when(text != "", reason))
        .withColumns(
            {
                "line_id": F.monotonically_increasing_id(),
                "record_id": F.when(is_valid, F.monotonically_increasing_id()),
                "line_text": F.when(~is_valid, text),
            }
        )
    )


def _parse_record(line: Column, feed: str) -> Column:
    """Parse a line into a struct of strings, or return null if it is malformed or has the wrong field count."""
    names = record_names(FEEDS[feed])
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    pattern = r"\A" + ",".join([FIELD_PATTERN] * len(names)) + r"\z"
    is_well_formed = F.when(line.contains('"'), line.rlike(pattern)).otherwise(
        comma_count == len(names) - 1
    )
    # The parser drops a trailing NUL from a quoted last field, so append an empty padding field.
    schema = ", ".join(f"{name} string" for name in (*names, "padding"))
    return F.when(
        is_well_formed, F.from_csv(F.concat(line, F.lit(",")), schema, {"escape": '"'})
    )


def _split_offsets(parsed: DataFrame) -> DataFrame:
    """Compute the offsets that convert each split's ids to line and record numbers.

    The window functions process only one row per split.
    """
    header_was_counted = (F.col("split_start") == 0) & F.min_by(
        F.col("record_id").isNotNull(), "line_id"
    )
    splits = parsed.groupBy(*SPLIT_KEY).agg(
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.count("line_id").alias("lines"),
        F.max("record_id").alias("last_record_id"),
        (F.count("record_id") - header_was_counted.cast("int")).alias("records"),
    )
    file_window = Window.partitionBy("feed", "file_path").orderBy("split_start")
    feed_window = Window.partitionBy("feed").orderBy(
        "file_name", "file_path", "split_start"
    )
    last_line_no = chunk_line_offset(F.col("file_path")) + F.sum("lines").over(
        file_window
    )
    return with_original_file_names(
        splits, parsed.filter(F.col("split_start") == 0)
    ).select(
        *SPLIT_KEY,
        "file_name",
        "first_line_id",
        (F.sum("records").over(feed_window) - F.col("last_record_id")).alias(
            "record_shift"
        ),
        (last_line_no - F.col("last_line_id")).alias("line_shift"),
    )
