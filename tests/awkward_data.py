"""A small edge-case dataset that satisfies key and not-null constraints but violates every other expectation.

All names, and the deliberately corrupted values and lines, are synthetic test data.
"""

from datetime import date, datetime, timedelta
from random import Random

from gaugebook import schema
from tests.rows import asset, calendar_day, make_incident, make_reading

LARGE_ID = 2**40
START = datetime(2025, 12, 24)

FIELDS = [
    (1, "North", "Basin", "AB", "Acme"),
    (2, "North", None, None, None),
    (LARGE_ID, "", "", "", "acme"),
    (4, "Unused", None, None, "Acme"),
]

ASSETS = [
    asset(1, "W-1", start_date="2024-12-31"),
    asset(2, " w-1", start_date="2026-01-02"),
    asset(3, "PUITS-É3", status="INACTIVE", start_date="2024-02-29"),
    asset(-4, 'C-4, 6" LINE', "COMPRESSOR", 2),
    asset(5, "W-5", field_id=99),
    asset(6, "W-6", "well", status="retired"),
    asset(7, "", "FACILITY", 2),
    asset(8, "W-8"),
    asset(9, "SILENT", field_id=LARGE_ID),
    asset(405, "SPRING", field_id=2, start_date="0001-01-01"),
    asset(LARGE_ID, "HUB-\U0001f6e2", "FACILITY", LARGE_ID),
]
FACT_ASSET_IDS = [1, 2, 3, -4, 5, 6, 8, LARGE_ID, 404]

VALID_NAMES = [
    "W-1",
    "  w-1 ",
    "puits-é3",
    'C-4, 6" LINE',
    "W-5",
    "W-8",
    "hub-\U0001f6e2",
    "",
    " ",
]
INVALID_NAMES = [
    None,
    "W-1\t",
    "\xa0W-8",
    "W-11",
    "W1",
    "PUITS-E",
    "HUB-X",
    "NOWHERE NEAR",
    "a; oil=b",
    "\\N",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2026",
    "2026-1-2",
    "2026-02-30",
    "2026-01-02 24:00:00",
    "0000-01-01",
    "2026-01-02 03",
    "now",
]
INVALID_TIMESTAMPS += [
    "2026-01-02t03:00",
    "2026-01-02\t",
    "2026-01-02 03:00Z",
    "2026-01-02 03:00:60",
]
EDGE_CASE_TIMESTAMPS = [
    "2026-01-02",
    " 2026-01-02T00:00 ",
    "2026-03-08 02:30:00",
    "1969-12-31 23:59:59",
    "2026-01-03 10:00",
]
INVALID_NUMBERS = [
    None,
    "",
    ".",
    "1e2",
    "1,5",
    "NaN",
    "1_0",
    "\t1",
    "--1",
    "٣",
    "-0.005",
    "9999999999.995",
    "9" * 50,
]
EDGE_CASE_NUMBERS = [
    "-0.004",
    "+.5",
    "5.",
    " 7 ",
    "1.005",
    "0" * 45 + "1.995",
    "0." + "4" * 47 + "9",
    "0",
]
REASONS = [None, "", " ", "TRIP", "trip ", "LEAK", "FUITE-É", "UNSPECIFIED"]
DESCRIPTIONS = [
    None,
    "",
    " ",
    "Breaker tripped",
    "breaker tripped",
    'Leak at the 2" flange, again',
    "???",
]
FLAGS = [None, "Y", "N", " yes", "True", "1", "T", "no", "", "Y\t"]

MALFORMED_LINES = [
    "",
    " ",
    "# remark, not data",
    ",,,,,",
    '"","","","","",""',
    ",,,,,,",
    '"unclosed,b,c,d,e,f',
    'a,b,c,d,e,"f',
    '"a"x,b,c,d,e,f',
    '"a" ,b,c,d,e,f',
    ' "a",b"",c",d\\,"\\",""""',
    "#a,b,c,d,e,f",
    "a\rb,b,c,d,e,f\r",
    "é" * 100 + ",b,c,d,e,f",
    "é" * 101 + ",b,c,d,e,f",
    "asset_name,prod_ts,oil_bbl,gas_mcf,water_bbl,source_system",
]
FILE_NAMES = ["b.csv", "B 1+1=2%41.csv", "_late/é*.csv", "b.csv.1"]
FILE_NAMES += ["добыча_северное_месторождение_2026-01-01.csv", 'a,"\n' + "ж" * 196]

PRICES = [
    (7, "2025-12-27", "70.10", None),
    (3, "2025-12-29", "71", "-0.125"),
    (9, "2025-12-29", None, "2.5"),
    (-1, "2026-01-03", "68", None),
    (LARGE_ID, "2026-01-03", None, None),
    (2, "2026-01-06", "69", "-0.5"),
]


def generate_edge_case_tables(seed=1):
    """Generate rows for every table in the dataset."""
    random = Random(seed)
    days = [START.date() + timedelta(offset) for offset in range(18) if offset != 10]
    return {
        schema.DIM_FIELD: FIELDS,
        schema.DIM_ASSET: ASSETS,
        schema.DIM_DATE: [
            calendar_day(day) for day in (*days, date(2026, 3, 8), date(1969, 12, 31))
        ],
        schema.FACT_PRODUCTION: _generate_production_facts(random),
        schema.FACT_DOWNTIME: _generate_downtime_facts(random),
        schema.STG_PRODUCTION: _to_staging_rows(
            random, [_random_raw_reading(random) for _ in range(500)]
        ),
        schema.STG_DOWNTIME: _to_staging_rows(
            random, [_random_raw_incident(random) for _ in range(120)]
        ),
        schema.STG_FIELD: _to_staging_rows(
            random, [_random_field_record(random) for _ in range(40)]
        ),
        schema.STG_ASSET: _to_staging_rows(
            random, [_random_asset_record(random) for _ in range(120)]
        ),
        schema.ERROR_LOG: _generate_log_entries(random),
        schema.FEED_LINES: _generate_feed_lines(random),
        schema.DAILY_PRICES: PRICES,
    }


def _maybe_edge_case(random, default, *edge_case_pools):
    return (
        random.choice(random.choice(edge_case_pools))
        if random.random() < 0.15
        else default
    )


def _random_timestamp(random, days=18, step_minutes=180):
    return START + timedelta(minutes=random.randrange(0, days * 1440, step_minutes))


def _generate_production_facts(random):
    rows = [
        make_reading(7, "1969-12-30 23:59:59", 1),
        make_reading(7, "1969-12-31 00:00:00", 1),
        make_reading(7, "1970-01-02", 3),
    ]
    rows += [
        make_reading(405, f"2025-03-09 0{hour}:30:00", hour) for hour in (0, 1, 2, 3, 8)
    ]
    for asset_id in FACT_ASSET_IDS:
        timestamp, volumes = START, (1, 2, 3)
        interval_seconds = random.choice([3600, 10_800, 21_600, 86_400])
        end = START + timedelta(days=random.choice([6, 17, 17, 17]))
        while timestamp < end:
            if random.random() < (0.2 if asset_id % 2 else 0.9):
                new_volumes = (f"{random.uniform(4, 5):.2f}", random.randrange(3), 0)
                volumes = _maybe_edge_case(
                    random,
                    new_volumes,
                    [(0, 0, 0), (-1, 0, 1), (-2, 0, 0), (900, "0.01", 50)],
                )
            rows.append(
                make_reading(
                    asset_id, timestamp, *volumes, random.choice(["RTU", "", None])
                )
            )
            timestamp += timedelta(
                seconds=_maybe_edge_case(
                    random,
                    interval_seconds,
                    [1, 1799, 5400, 10_800, 10_800, 16_200, 200_000],
                )
            )
    return rows


def _generate_downtime_facts(random):
    rows = [make_incident(-1, 7, "1969-12-30 23:00:00", "1970-01-01 00:00:00", 25)]
    rows.append(
        make_incident(0, 405, "2025-03-09 02:30:00", "2025-03-09 04:00:00", "1.50")
    )
    burst_times = [_random_timestamp(random, step_minutes=720) for _ in range(8)]
    for index in range(150):
        start = _random_timestamp(random, step_minutes=60)
        if index % 5 == 0:
            start = random.choice(burst_times) + timedelta(
                seconds=random.choice([-301, -1, 0, 299, 300, 600])
            )
        durations = [
            -3600,
            0,
            1,
            3600,
            3600,
            10_800,
            21_600,
            _maybe_edge_case(random, 60, [300_000]),
        ]
        end = start + timedelta(seconds=random.choice(durations))
        hours = _maybe_edge_case(random, f"{random.uniform(0, 30):.2f}", [None])
        details = (
            hours,
            random.choice(REASONS),
            random.choice(DESCRIPTIONS),
            random.choice("NNNNYn"),
        )
        rows.append(
            make_incident(
                LARGE_ID + 3 * index,
                random.choice(FACT_ASSET_IDS),
                start,
                end,
                *details,
            )
        )
    return rows + [(row[0] + 1, *row[1:]) for row in rows[2:30]]


def _random_raw_reading(random):
    return (
        _maybe_edge_case(random, random.choice(VALID_NAMES), INVALID_NAMES),
        _maybe_edge_case(
            random,
            str(_random_timestamp(random)),
            INVALID_TIMESTAMPS,
            EDGE_CASE_TIMESTAMPS,
        ),
        *(
            _maybe_edge_case(
                random,
                random.choice(["0", "2", "3.125"]),
                INVALID_NUMBERS,
                EDGE_CASE_NUMBERS,
            )
            for _ in schema.VOLUMES
        ),
        random.choice(["RTU", "rtu", "", None]),
    )


def _random_raw_incident(random):
    start = _random_timestamp(random)
    end = start + timedelta(
        seconds=random.choice([-1, 0, 17, 18, 522, 10_800, 200_000])
    )
    edge_case_intervals = [
        ("2026-03-08 02:30", "2026-03-08T04:00"),
        (str(start), None),
        ("x", str(end)),
    ]
    return (
        _maybe_edge_case(random, random.choice(VALID_NAMES), INVALID_NAMES),
        *_maybe_edge_case(random, (str(start), str(end)), edge_case_intervals),
        random.choice(REASONS),
        random.choice(DESCRIPTIONS),
        random.choice(FLAGS),
    )


def _random_field_record(random):
    return (
        random.choice([None, 1, 2, 5, 6, LARGE_ID]),
        _maybe_edge_case(
            random, random.choice(["East", "", "é" * 100]), [None, "x" * 100 + " "]
        ),
        _maybe_edge_case(random, None, ["b" * 121, "Basin"]),
        _maybe_edge_case(random, "AB", ["p" * 11, None]),
        _maybe_edge_case(random, "Acme", ["o" * 121, None]),
    )


def _random_asset_record(random):
    asset_id = random.choice([None, 1, 1, 1, 3, 8, 20, 21, 22, 23, LARGE_ID])
    return (
        asset_id,
        random.choice(
            [
                f"NEW-{asset_id}",
                f"NEW-{asset_id}",
                " w-8",
                "twin",
                "TWIN ",
                None,
                "n" * 101,
            ]
        ),
        _maybe_edge_case(random, "WELL", ["well", "", None, "t" * 31]),
        _maybe_edge_case(random, random.choice([1, 2]), [None, 99]),
        _maybe_edge_case(
            random, random.choice(["ACTIVE", "INACTIVE"]), ["ACTIVE ", None, "s" * 21]
        ),
        random.choice([None, "2020-02-29", "0001-01-01"]),
    )


def _to_staging_rows(random, records):
    """Build staging rows with some duplicates, and with non-contiguous load IDs unrelated to arrival order."""
    records = records + random.sample(records, len(records) // 5)
    load_ids = random.sample(range(-50, LARGE_ID), len(records))
    arrival_times = [
        "2026-01-05 00:00:00",
        "2026-01-31 23:59:59",
        "2026-02-01 00:00:00",
        "2026-03-08 02:30:00",
    ]
    return [
        (load_id, *record, random.choice(arrival_times))
        for load_id, record in zip(load_ids, records)
    ]


def _generate_log_entries(random):
    entries = []
    for _ in range(120):
        values = [
            "" if value is None else value for value in _random_raw_reading(random)
        ]
        payload = "asset_name={}; prod_ts={}; oil={}; gas={}; water={}".format(*values)
        messages = [
            "Rejected row: ",
            "Rejected row:",
            "rejected row: X",
            "Rejected row: MISSING_DIM_DATE date_key=1",
        ]
        entries.append(
            (
                _maybe_edge_case(
                    random, "sp_load_production_hourly", ["sp_load_downtime_events"]
                ),
                random.choice([None, "", "W-1|x"]),
                _maybe_edge_case(random, "Rejected row: UNKNOWN_ASSET", messages),
                _maybe_edge_case(
                    random,
                    payload,
                    [
                        None,
                        "timeout",
                        " " + payload,
                        payload + "; water=1",
                        payload + "\n",
                    ],
                ),
            )
        )
    return _to_staging_rows(random, entries)


def _generate_feed_lines(random):
    def to_csv_line(values):
        quoted = (
            (
                '"' + value.replace('"', '""') + '"'
                if value and "," in value
                else value or ""
            )
            for value in values
        )
        return ",".join(quoted)

    rows = [
        ("other.csv", 2, "weather", "a,b,c,d,e,f"),
        ("header only.csv", 1, "production", "a,b,c,d,e,f"),
    ]
    for feed, make_record in (
        ("production", _random_raw_reading),
        ("downtime", _random_raw_incident),
    ):
        for file_name, header in zip(
            FILE_NAMES,
            ["a,b,c,d,e,f", "", "junk", "h,h,h,h,h,h", "a,delivered_as=b", "é"],
        ):
            lines = [
                to_csv_line(make_record(random)) for _ in range(50)
            ] + MALFORMED_LINES
            random.shuffle(lines)
            rows += [
                (f"{file_name}.{feed}", line_number, feed, text)
                for line_number, text in enumerate([header, *lines], 1)
            ]
    random.shuffle(rows)
    return rows
