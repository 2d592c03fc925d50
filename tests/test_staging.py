"""Tests for loading CSV files into the staging tables. The malformed lines are synthetic."""

import gzip
from collections import Counter
from itertools import product

import pytest

from gaugebook.jobs.staging import clear_staging, stage_files, stage_rows
from gaugebook.operators.constraints import ConstraintViolation
from gaugebook.schema import FEED_LINES, QUARANTINED_LINES, STG_PRODUCTION, record_names
from gaugebook.sources.landing import land_feed_lines
from tests.rows import (
    NOW,
    collect_multiset,
    create_df,
    collect_tuples,
    make_raw_reading,
    store,
)

HEADER = "asset_name,prod_ts,oil_bbl,gas_mcf,water_bbl,source_system"


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def stage_and_read(warehouse, landing_dir):
    """Stage a directory of production files and return the staging table ordered by load ID."""
    stage_files(
        warehouse, {"production": str(landing_dir)}, NOW.replace(microsecond=999)
    )
    return warehouse.read(STG_PRODUCTION.with_lineage).orderBy("load_id")


def make_numbered_lines(prefix, count):
    """Build CSV lines containing their line numbers. Every seventh line is malformed and every eleventh is empty."""
    return [HEADER] + [
        "" if n % 11 == 0 else f"{prefix}{n},t,1,2,3" + ",s" * (n % 7 > 0)
        for n in range(2, count)
    ]


def test_fields_are_staged_verbatim(warehouse, landing):
    expected = {
        ' a ,1e2,,"",NULL,\\N': (" a ", "1e2", None, None, "NULL", "\\N"),
        '"a, ""b""",6" pipe, "x",",",\\,"\\"': (
            'a, "b"',
            '6" pipe',
            ' "x"',
            ",",
            "\\",
            "\\",
        ),
        "#remark,,,,,": ("#remark", None, None, None, None, None),
        "é" * 100 + ",,,,,\t": ("é" * 100, None, None, None, None, "\t"),
    }
    (landing / "a.csv").write_bytes("\n".join([HEADER, *expected]).encode())
    staged = stage_and_read(warehouse, landing)
    assert collect_tuples(staged, *record_names(STG_PRODUCTION)) == list(
        expected.values()
    )
    assert set(collect_tuples(staged, "load_dtm")) == {(str(NOW),)}


def parse_csv_line(line):
    """Parse a CSV line character by character and return its fields, or None if the quoting is invalid."""
    fields, state = [""], "opening"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state != "quoted" and char == ",":
            fields, state = [*fields, ""], "opening"
        elif state == "opening" and char == '"':
            state = "quoted"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else tuple(field or None for field in fields)


def test_short_fields_match_reference_csv_parser(warehouse, landing):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product('a", \\\r\0', repeat=length)
    ]
    values += [
        "".join(chars) for length in (5, 6) for chars in product('a", ', repeat=length)
    ]
    lines = [
        template.format(value)
        for value in values
        for template in ("{},b,c,d,e,f", "a,{},d,e,f", "a,b,c,d,e,{}")
    ]
    (landing / "a.csv").write_bytes("\r\n".join([HEADER, *lines, ""]).encode())
    staged = collect_tuples(
        stage_and_read(warehouse, landing), "line_no", *record_names(STG_PRODUCTION)
    )
    actual = {lines[line_no - 2]: tuple(fields) for line_no, *fields in staged}
    expected = {
        line: fields
        for line in lines
        if (fields := parse_csv_line(line)) and len(fields) == 6
    }
    assert [
        (line, actual.get(line))
        for line in lines
        if actual.get(line) != expected.get(line)
    ] == []


def test_invalid_lines_are_quarantined_with_file_name_and_line_number(
    warehouse, landing
):
    malformed_lines = [
        "a,b,c,d,e",
        "a,b,c,d,e,f,g",
        '"a,b,c,d,e,f',
        '"a"x,b,c,d,e,f',
        " ",
    ]
    oversized_line = "a," + "9" * 20 + ",c,d,e,f"
    (landing / "day 1+2.csv").write_text(
        "\r\n".join([HEADER, *malformed_lines, "", oversized_line]) + "\r\n"
    )
    assert stage_and_read(warehouse, landing).isEmpty()
    quarantined = warehouse.read(QUARANTINED_LINES)
    assert sorted(
        collect_tuples(quarantined, "file_name", "line_no", "line_text", "reason")
    ) == [
        *(
            ("day 1+2.csv", line_no, line, "MALFORMED_LINE")
            for line_no, line in enumerate(malformed_lines, 2)
        ),
        ("day 1+2.csv", 8, oversized_line, "FIELD_TOO_LONG"),
    ]


@pytest.mark.parametrize("generated_code", ["true", "false"])
def test_load_ids_follow_file_and_line_order_across_input_splits(
    warehouse, landing, configure, generated_code
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.codegen.wholeStage": generated_code,
        }
    )
    store(warehouse, STG_PRODUCTION, [make_raw_reading(2**40, "earlier", "t")])
    sizes = {"B": 300, "a": 200, "b": 9, "c": 9}
    for name, size in sizes.items():
        content = (
            "\N{BYTE ORDER MARK}" + "\n".join(make_numbered_lines(name, size))
        ).encode()
        if name == "a":
            (landing / "a.csv.gz").write_bytes(gzip.compress(content))
        else:
            (landing / f"{name}.csv").write_bytes(content)
    valid_rows = [
        (f"{name}{n}", n)
        for name, size in sizes.items()
        for n in range(2, size)
        if n % 7 and n % 11
    ]
    assert collect_tuples(
        stage_and_read(warehouse, landing), "load_id", "asset_name", "line_no"
    ) == [
        (2**40 + offset, *row)
        for offset, row in enumerate([("earlier", None), *valid_rows])
    ]


def test_chunked_file_preserves_name_and_line_numbers(spark, warehouse, landing):
    file_name = "_late/é 100%.csv"
    lines = [
        (file_name, line_no, "production", line)
        for line_no, line in enumerate(make_numbered_lines("x", 40), 1)
    ]
    feed_dirs = land_feed_lines(
        create_df(spark, FEED_LINES, reversed(lines)), str(landing), piece_lines=6
    )
    assert len(list(landing.glob("*/piece=*"))) == 7
    assert collect_tuples(
        stage_and_read(warehouse, feed_dirs["production"]),
        "asset_name",
        "file_name",
        "line_no",
    ) == [(f"x{n}", file_name, n) for n in range(2, 40) if n % 7 and n % 11]


def test_stage_rows_preserves_order_and_continues_ids_after_truncate(spark, warehouse):
    names = [(f"W-{n}",) for n in range(20)]
    stage_rows(
        warehouse, "production", create_df(spark, "asset_name string", names), NOW
    )
    clear_staging(warehouse)
    assert warehouse.read(STG_PRODUCTION).isEmpty()
    stage_rows(
        warehouse, "production", create_df(spark, "asset_name string", names), NOW
    )
    assert collect_multiset(
        warehouse.read(STG_PRODUCTION), "load_id", "asset_name", "oil_bbl"
    ) == Counter((load_id, name, None) for load_id, (name,) in enumerate(names, 21))


def test_stage_rows_rejects_oversized_values(spark, warehouse):
    with pytest.raises(ConstraintViolation, match="over-long text"):
        stage_rows(
            warehouse,
            "downtime",
            create_df(spark, "is_planned string", [("Y",), ("perhaps",)]),
        )
    assert warehouse.version == 0
