"""Tests for ingesting pulled extracts, pushed messages and text. All invalid input is synthetic."""

import json
from collections import Counter
from contextlib import suppress
from random import Random

import pytest

from practice_marts.ingest import queries
from practice_marts.ingest.feeds import append_feeds_to_raw
from practice_marts.ingest.pulls import PULLED_SESSIONS, find_pulls, load_pulls
from practice_marts.ingest.pushes import (
    PUSHED_SESSIONS,
    QUARANTINED_MESSAGES,
    load_messages,
    parse_messages,
)
from practice_marts.ingest.recovery import find_missing_sessions
from practice_marts.ingest.text_import import (
    IMPORTED_SESSIONS,
    QUARANTINED_IMPORTS,
    BadValuesError,
    cast_text,
    import_text,
)
from practice_marts.monitoring.drift import profile_field_drift
from practice_marts.plans.edits import CURRENT_SESSIONS, upsert_sessions
from practice_marts.plans.erasure import erase_users
from practice_marts.registry import equivalent_sql
from practice_marts.schemas import EXTRACTS, MESSAGES, SESSIONS_AS_TEXT
from practice_marts.sources.compaction import compact
from practice_marts.sources.warehouse import RAW
from practice_marts.streaming.intake import ingest_pushes
from practice_marts.streaming.replay import DELIVERY_COLUMN, replay
from tests.support import (
    assert_matches_sql,
    at,
    day,
    frame,
    lookup,
    session,
    values,
)

REJECTION_REASONS = {
    "{}": None,
    ' {"count": -0, "notes": null}\n': None,
    '{"count": -2147483648, "Count": "ignored", "extra": {"count": 1.5, "count": 2}}': None,
    '{"created_at": "2024-03-10T02:30:00.1"}': None,
    '{"count": "7"}': "bad_value",
    '{"count": 7.0}': "bad_value",
    '{"count": 7e0}': "bad_value",
    '{"count": 2147483648}': "bad_value",
    '{"count": 123456789012345678901234567890123456789012}': "bad_value",
    '{"count": 1e400}': "bad_value",
    '{"count": {"part": 1, "part": 2}}': "bad_value",
    '{"duration_minutes": [7]}': "bad_value",
    '{"created_at": 1704067200}': "bad_value",
    '{"created_at": ""}': "bad_value",
    '{"created_at": "2024-01-01"}': "bad_value",
    '{"created_at": "2024-01-01T00:00:00Z"}': "bad_value",
    '{"created_at": "2024-01-01T00:00:00\\n"}': "bad_value",
    '{"created_at": "2024-01-01T00:00:00.1234567"}': "bad_value",
    '{"updated_at": "2024-01-01T23:59:60"}': "bad_value",
    '{"recitation_timestamp": "2023-02-29T00:00:00"}': "bad_value",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    '"{}"': "malformed",
    "[{}]": "malformed",
    "{},{}": "malformed",
    "{}]": "malformed",
    "{} trailing": "malformed",
    '{},{"_end_of_payload": 1}]': "malformed",
    "{'count': 7}": "malformed",
    '{"count": 7,}': "malformed",
    '{"count": 07}': "malformed",
    '{"count": NaN}': "malformed",
    '{"notes": "raw\ttab"}': "malformed",
    '{"notes": "never closed\n}': "malformed",
    '{"notes": "never closed\\q, "count": 7}': "malformed",
}


def messages(spark, payloads, first_id=0):
    records = (
        {"message_id": message_id, "received_at": at("2024-01-01"), "payload": payload}
        for message_id, payload in enumerate(payloads, first_id)
    )
    return frame(spark, records, MESSAGES)


def test_payloads_are_validated_strictly(spark):
    assert (
        lookup(parse_messages(messages(spark, REJECTION_REASONS)), "payload", "reason")
        == REJECTION_REASONS
    )


def test_text_is_unescaped_and_otherwise_unchanged(spark):
    notes = [
        "",
        " null ",
        "null",
        'a "quote"\n\\',
        "\U0001f64f",
        "007",
        ': "x": ',
        '"' * 50_000,
    ]
    payloads = [json.dumps({"notes": note}) for note in notes]
    assert values(parse_messages(messages(spark, payloads)), "notes") == sorted(notes)


def test_field_drift_counts_duplicate_json_keys_once(spark):
    payloads = ['{"a": 1, "a": 2.5}', '{"a": 1e3, "b": {"x": 1, "x": 2}}']
    drift_df = profile_field_drift(messages(spark, payloads)).select(
        "field_name", "json_type", "messages"
    )
    assert sorted(map(tuple, drift_df.collect())) == [
        ("a", "number", 2),
        ("b", "object", 1),
    ]


def test_fuzzed_payload_parsing_matches_python_json(spark):
    valid_payload = '{"a": "x\\": \\"y\\\\", "b" : -1.5, "c": [true, ":"], "d": {"e": "7"}, "f": null}'
    rng, payloads = Random(5), []
    for _ in range(3000):
        chars = list(valid_payload)
        for _ in range(rng.randrange(3)):
            chars[rng.randrange(len(chars))] = rng.choice(["", *'"\\:,{}[] \n7'])
        payloads.append("".join(chars))

    json_types = {
        str: "string",
        list: "array",
        dict: "object",
        bool: "boolean",
        type(None): "null",
    }
    expected = Counter()
    for payload in payloads:
        with suppress(json.JSONDecodeError):
            fields = json.loads(payload).items()
            expected.update(
                (name, json_types.get(type(value), "number")) for name, value in fields
            )
    drift_rows = profile_field_drift(messages(spark, payloads)).collect()
    assert {
        (row.field_name, row.json_type): row.messages for row in drift_rows
    } == expected


def write_landing_file(landing_dir, date, *lines):
    pull_dir = landing_dir / date
    pull_dir.mkdir(parents=True)
    (pull_dir / "page-1.json").write_text("\n".join(lines))


def test_pull_with_malformed_record_is_not_partially_loaded(spark, warehouse, tmp_path):
    write_landing_file(
        tmp_path, "2024-01-01", '{"repetitions": 1}', '{"repetitions": "many"}'
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        load_pulls(warehouse, find_pulls(spark, str(tmp_path)))
    assert warehouse.read(PULLED_SESSIONS).isEmpty()


@pytest.mark.parametrize(
    "column, readable, unreadable",
    [
        (
            "count",
            {" -0 ": 0, "+" + "0" * 30 + "7": 7, "2147483647": 2**31 - 1},
            ["", " ", "+", "1e3", "7.", "7 min", " 7", "-2147483649"],
        ),
        (
            "created_at",
            {
                "0001-01-01": at("0001-01-01"),
                "9999-12-31T23:59:59.5": at("9999-12-31 23:59:59.5"),
            },
            [
                "0000-01-01",
                "2024",
                "2024-1-1",
                "2024-01-01T",
                "2024-01-01 00:00:00+01:00",
                "now",
            ],
        ),
    ],
)
def test_cast_text_accepts_only_supported_formats(spark, column, readable, unreadable):
    records = [{"id": text, column: text} for text in [*readable, *unreadable]]
    typed_df = cast_text(frame(spark, records, SESSIONS_AS_TEXT))
    assert lookup(typed_df, "id", column) == readable | dict.fromkeys(unreadable)
    assert values(typed_df.filter(f"bad_columns = '{column}'"), "id") == sorted(
        unreadable
    )


def test_import_quarantines_original_text_or_raises_in_strict_mode(spark, warehouse):
    records = [
        {"id": "a", "count": "7"},
        {"id": "b", "count": " n/a", "updated_at": "soon"},
    ]
    text_df = frame(spark, records, SESSIONS_AS_TEXT)
    with pytest.raises(BadValuesError, match="1 rows in count,updated_at"):
        import_text(warehouse, text_df, "legacy", strict=True)
    assert warehouse.table_names() == []

    for _ in range(2):
        import_text(warehouse, text_df, "legacy")
    assert values(warehouse.read(IMPORTED_SESSIONS), "count") == [7]
    assert values(warehouse.read(QUARANTINED_IMPORTS), "count") == [" n/a"]


def test_gather_raw_feeds_unions_valid_rows_from_both_feeds(spark, awkward_dir):
    pushed_sql, imported_sql = map(
        equivalent_sql, [queries.ingest_pushed_json, queries.cast_text_columns]
    )
    query = f"""
        SELECT * EXCLUDE (message_id, status) FROM ({pushed_sql}) WHERE status = 'loaded'
        UNION ALL
        SELECT * EXCLUDE (bad_columns) FROM ({imported_sql}) WHERE bad_columns = ''
    """
    assert_matches_sql(queries.gather_raw_feeds(spark, awkward_dir), query, awkward_dir)


def test_append_feeds_to_raw_excludes_erased_users(spark, warehouse):
    load_messages(
        warehouse, messages(spark, ['{"user_id": "ann"}', '{"user_id": "bob"}'])
    )
    erase_users(warehouse, frame(spark, [session(user_id="ann")]))
    append_feeds_to_raw(warehouse)
    assert values(warehouse.read(RAW), "user_id") == ["bob"]


def test_reload_after_rollback_is_appended_to_raw_once(spark, warehouse):
    load_messages(warehouse, messages(spark, ['{"id": "a"}']))
    warehouse.table(PUSHED_SESSIONS).restore(0)
    load_messages(warehouse, messages(spark, ['{"id": "a"}']))
    append_feeds_to_raw(warehouse)
    assert values(warehouse.read(RAW), "id") == ["a"]

    warehouse.table(PUSHED_SESSIONS).restore(0)
    load_messages(warehouse, messages(spark, ['{"id": "b"}'], first_id=1))
    append_feeds_to_raw(warehouse)
    assert values(warehouse.read(RAW), "id") == ["a", "b"]


def test_recovered_edit_preserves_duration_and_notes(spark, warehouse):
    latest = session(
        "a", duration_minutes=25, notes="calm", updated_at=at("2024-01-02")
    )
    log_df = frame(spark, [session("a"), latest])
    edit = {"recitation_id": "a", "repetitions": 99, "updated_at": at("2024-01-03")}
    extracts_df = frame(
        spark, [edit, {"recitation_id": "b", "duration_seconds": 90}], EXTRACTS
    )
    upsert_sessions(warehouse, log_df, "log")
    upsert_sessions(warehouse, find_missing_sessions(extracts_df, log_df), "recovered")
    current_df = warehouse.read(CURRENT_SESSIONS.table).select(
        "id", "count", "duration_minutes", "notes"
    )
    assert sorted(current_df.collect()) == [
        ("a", 99, 25, "calm"),
        ("b", None, None, None),
    ]


@pytest.mark.parametrize("streamed", [False, True])
def test_json_injection_payloads_are_quarantined(spark, warehouse, streamed):
    payloads = [
        '{"id":"a"}],"values":[{"id":"b","count":3}',
        '],"values":[{"id":"c"}',
        '{"id":"d"},{}],"other":[{}',
        '{}],"values":[{},{"id":"e"}',
    ]
    messages_df = messages(spark, payloads)
    if streamed:
        replay(
            ingest_pushes,
            warehouse,
            messages_df.selectExpr("*", f"0 AS {DELIVERY_COLUMN}"),
        )
    else:
        load_messages(warehouse, messages_df)
    assert (
        warehouse.read(PUSHED_SESSIONS).isEmpty()
        and profile_field_drift(messages_df).isEmpty()
    )
    assert values(warehouse.read(QUARANTINED_MESSAGES), "reason") == [
        "malformed"
    ] * len(payloads)
