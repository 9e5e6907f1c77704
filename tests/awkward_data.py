"""Small input tables in which nearly every value is an edge case.

All data is synthetic, including the malformed numbers, timestamps and messages. Values are
sampled from short lists, so ties, duplicates and exact boundary values are common.
"""

import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from practice_marts.sources.scan import INPUT_SCHEMAS
from tests.support import at, day

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [None, "", " ", "a", "A", "Ａ", "\U0001f64f"]
IDS = [*EDGE_CASE_STRINGS, *(f"s{i}" for i in range(260))]
USERS = [*EDGE_CASE_STRINGS, *["guest"] * 6, *(f"u{i}" for i in range(8))]
MANTRAS = [
    *EDGE_CASE_STRINGS,
    *["Dawn Sāng"] * 5,
    *("dawn sāng", " Dawn Sāng ", "Dawn\tSāng", "Dawn  Sāng", "Dawn Sāng"),
    *("Dawn Sang", "Dawn San", "Dwn San", "dusk", "dusks", "dusky", "\U0001f64fusky"),
    *("long" * 40 + "a", "long" * 40 + "b", "long" * 40 + "cd"),
]
COUNTS = [None, -3, 0, 1, 1, 107, 108, 2**31 - 1]
DURATIONS = [None, None, -30, 0, 1, 30, 30, 4320]
NOTES = [None, None, "", "null", 'said "ah"\r\nthen left', "\U0001f64f", "Ａ"]
SESSION_START_TIMES = [None] + [
    at(text)
    for text in (
        "1969-12-31 23:59:59.5",
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00",
        "2024-01-01 00:30",
        "2024-01-31 23:59:59.999999",
        "2024-02-01 00:00",
        "2024-02-26 17:59:59.999999",
        "2024-02-26 18:00",
        "2024-03-04 06:00",
        "2024-03-10 01:45",
        "2024-03-10 02:15",
        "2024-03-10 02:45:00.000001",
        "2024-03-17 12:00",
        "2024-03-20 12:00",
        "2024-03-24 23:50",
        "2024-03-30 23:45",
        "2024-03-31 00:00",
        "2024-03-31 23:59:59.999999",
        "2024-04-01 00:00",
        "2024-04-04 00:00",
        "2037-06-15 12:00",
    )
]
WRITE_TIMES = [None] + [
    at(text)
    for text in (
        "2024-01-02 00:00",
        "2024-01-02 03:00",
        "2024-01-02 03:00:00.000001",
        "2024-01-02 03:00:30",
        "2024-01-02 05:00",
        "2024-02-01 00:00",
        "2024-02-01 03:05",
        "2024-02-27 03:00",
        "2024-02-28 03:00",
        "2024-02-29 03:00",
        "2024-03-10 02:30",
        "2024-03-31 03:00",
    )
]
EXTRACT_TIMES = [at("2024-01-31 02:00"), at("2024-02-01 00:00"), at("2024-03-10 02:00")]

INTEGER_STRINGS = [
    None,
    "7",
    "7",
    " +007 ",
    "-2147483648",
    "2147483648",
    "1.0",
    "",
    "\t7",
    "٧",
    "7\n",
]
TIMESTAMP_STRINGS = [
    *(
        None,
        "2024-02-29",
        " 2024-03-10 02:30:00 ",
        "2024-01-05T17:23:38.123456",
        "0001-01-01",
    ),
    *("2023-02-29", "2024-01-05 24:00:00", "2024-01-05 17:23", "05/01/2024", "", "n/a"),
]
MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        "null",
        "[]",
        "7",
        '{"id": "cut',
        '{"id": "a"} and more',
        '{"id": "a"}{"id": "b"}',
    ),
    *(
        "{}",
        '{"count": "7"}',
        '{"count": 7.0}',
        '{"count": 2147483648}',
        '{"count": true}',
    ),
    *('{"created_at": "2024-02-30T00:00:00"}', '{"created_at": "2024-01-01 00:00:00"}'),
    *('{"id":"a"}],"values":[{"id":"b","count":3}', '],"values":[{"id":"c"}'),
    '{"User_Id": "x", "device": {"count": "nested"}, "tags": [1], "\\u0069d": "escaped"}',
]

RUNS = [
    (7, "2023-12-31 03:00", "2023-12-30", "2023-12-30"),
    (3, "2024-01-02 03:00", "2024-01-01", "2024-01-01"),
    (2, "2024-01-02 03:00", "2023-12-31", "2024-01-01"),
    (9, "2024-01-02 04:00", "2023-12-31", "2023-12-31"),
    (4, "2024-03-10 02:30", "2024-02-26", "2024-03-10"),
    (5, "2024-03-11 02:30", "2024-03-24", "2024-03-17"),
    (1, "2024-04-01 03:00", "2024-03-31", "2024-03-31"),
]
COMMITS = [
    (50, "2024-01-01 12:00"),
    (40, "2024-02-01 03:05"),
    (45, "2024-02-01 03:05"),
    (10, "2024-03-10 02:30"),
]

ERASURE_REQUESTS = [
    (USERS[-1], "2024-04-01 03:00"),
    (USERS[-1], "2024-04-02 00:00"),
    (USERS[-2], "2024-04-01 03:00:00.000001"),
    *((user, "2024-01-01 00:00") for user in (None, "", "nobody")),
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = Random(7)
    sessions = _add_duplicates(rng, [_generate_session(rng) for _ in range(500)])
    tables = {
        "practice_log": sessions,
        "practice_batch": [_generate_session(rng) for _ in range(60)]
        + rng.sample(sessions, 10),
        "practice_text": _add_duplicates(
            rng, [_generate_string_session(rng) for _ in range(300)]
        ),
        "api_extracts": _add_duplicates(
            rng, [_generate_extract_record(rng) for _ in range(300)]
        ),
        "push_messages": _add_duplicates(rng, _generate_messages(rng)),
        "scheduled_runs": [
            dict(
                run_id=run_id,
                started_at=at(ts),
                start_ds=day(start),
                end_ds=day(end),
                cause="x",
            )
            for run_id, ts, start, end in RUNS
        ],
        "erasure_requests": [
            dict(request_id=request_id, user_id=user, requested_at=at(ts))
            for request_id, (user, ts) in [
                *enumerate(ERASURE_REQUESTS),
                (0, ERASURE_REQUESTS[0]),
            ]
        ],
        "snapshot_commits": [
            dict(snapshot_id=key, committed_at=at(ts)) for key, ts in COMMITS
        ],
    }
    for name, records in tables.items():
        table = pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")


def _add_duplicates(rng: Random, records: list[dict]) -> list[dict]:
    return records + rng.choices(records, k=len(records) // 8)


def _draw(rng: Random, **choices: list) -> dict:
    return {column: rng.choice(values) for column, values in choices.items()}


def _generate_session(rng: Random) -> dict:
    return _draw(
        rng,
        id=IDS,
        user_id=USERS,
        mantra_name=MANTRAS,
        count=COUNTS,
        duration_minutes=DURATIONS,
        recitation_timestamp=SESSION_START_TIMES,
        notes=NOTES,
        created_at=WRITE_TIMES,
        updated_at=WRITE_TIMES[:3],
    )


def _generate_string_session(rng: Random) -> dict:
    return _generate_session(rng) | _draw(
        rng,
        count=INTEGER_STRINGS,
        duration_minutes=INTEGER_STRINGS,
        recitation_timestamp=TIMESTAMP_STRINGS,
        created_at=TIMESTAMP_STRINGS,
        updated_at=TIMESTAMP_STRINGS[:6],
    )


def _generate_extract_record(rng: Random) -> dict:
    return _draw(
        rng,
        recitation_id=IDS,
        user_id=USERS,
        mantra_name=MANTRAS,
        repetitions=COUNTS,
        duration_seconds=DURATIONS,
        event_timestamp=SESSION_START_TIMES,
        created_at=WRITE_TIMES,
        updated_at=WRITE_TIMES[:3],
        device_type=[None, "", " ", "phone", " Phone ", "\tphone", "WATCH"],
        app_version=[None, "", "1.9.0", "1.10.2"],
        extracted_at=EXTRACT_TIMES,
    )


def _generate_messages(rng: Random) -> list[dict]:
    valid_payloads = [
        json.dumps(_generate_session(rng), default=lambda ts: ts.isoformat())
        for _ in range(40)
    ]
    return [
        {
            "message_id": message_id,
            "received_at": rng.choice(WRITE_TIMES[1:]),
            "payload": payload,
        }
        for message_id, payload in enumerate(valid_payloads + MALFORMED_PAYLOADS)
    ]
