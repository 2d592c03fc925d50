"""Restore archived feed lines as CSV files.

Large files are written in chunks, so that no single task holds a whole file. Each chunk is stored in a folder named
``piece=<record offset>-<file name hash>``, and its header ends with the original file name. This allows names of
any length and with any characters, while the reader can still recover the name and the original line numbers.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.schema import FEEDS, record_names
from gaugebook.session import get_shuffle_partitions
from gaugebook.sources.files import Folder

CHUNK_PATTERN = r"/piece=(\d+)-[0-9a-f]{64}/[^/]*\z"
ORIGINAL_NAME_MARKER = ",delivered_as="
LINES_PER_CHUNK = 1_000_000

# Offsets are zero-padded to this width, so that a file's chunks sort correctly by name.
OFFSET_DIGITS = 19


def land_feed_lines(
    lines: DataFrame,
    landing_path: str,
    feeds: Collection[str] = tuple(FEEDS),
    piece_lines: int = LINES_PER_CHUNK,
) -> dict[str, str]:
    """Write rows of ``feed_lines`` as CSV files under a landing folder, and return each feed's folder."""
    record_index = F.greatest(F.col("line_no") - 2, F.lit(0))
    offset = F.lpad(record_index - record_index % piece_lines, OFFSET_DIGITS, "0")
    chunked_lines = lines.filter(F.col("feed").isin(*feeds)).withColumn(
        "offset", offset
    )
    header = F.coalesce(
        *(
            F.when(F.col("feed") == feed, ",".join(record_names(FEEDS[feed])))
            for feed in feeds
        )
    )
    chunk_header = F.concat(
        header, F.lit(ORIGINAL_NAME_MARKER), F.url_encode("file_name")
    )
    headers = (
        chunked_lines.select("feed", "file_name", "offset")
        .distinct()
        .withColumn("line_text", chunk_header)
    )
    (
        chunked_lines.filter(F.col("line_no") != 1)
        .unionByName(headers, allowMissingColumns=True)
        .select(
            "feed",
            F.concat_ws("-", "offset", F.sha2("file_name", 256)).alias("piece"),
            "line_no",
            "line_text",
        )
        .repartition(get_shuffle_partitions(lines.sparkSession), "feed", "piece")
        .sortWithinPartitions("feed", "piece", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.mode("append")
        .partitionBy("feed", "piece")
        .text(landing_path, lineSep="\r\n")
    )
    return {
        feed: Folder(lines.sparkSession, landing_path).subfolder(f"feed={feed}")
        for feed in feeds
    }


def with_original_file_names(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the original ``file_name`` for each ``file_path``, whether it is a whole file or a chunk.

    ``lines`` must include each chunk's header, as the ``line_text`` with the chunk's lowest ``line_id``.
    """
    path = F.col("file_path")
    text = F.col("line_text")
    headers = lines.filter(
        text.contains(ORIGINAL_NAME_MARKER) & path.rlike(CHUNK_PATTERN)
    ).groupBy(path)
    names = headers.agg(
        F.url_decode(
            F.substring_index(F.min_by(text, "line_id"), ORIGINAL_NAME_MARKER, -1)
        ).alias("file_name")
    )
    basename = _unescape(F.substring_index(path, "/", -1))
    return files.join(names, "file_path", "left").withColumn(
        "file_name", F.coalesce("file_name", basename)
    )


def chunk_line_offset(path: Column) -> Column:
    """Return the offset to add to a chunk's line numbers to get the original ones, or zero for a whole file."""
    return F.zeroifnull(F.regexp_extract(path, CHUNK_PATTERN, 1).try_cast("bigint"))


def _unescape(text: Column) -> Column:
    """Decode percent-encoded text. Unlike in form decoding, plus signs are preserved."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
