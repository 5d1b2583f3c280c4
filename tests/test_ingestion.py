"""Tests for record decoding and validation. The malformed payloads are synthetic."""

import json
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from cartsignal import schemas
from cartsignal.operators import ingestion
from tests.support import (
    START_TIME,
    at,
    collect_dicts,
    make_event,
    frame,
    get_physical_plan,
    make_raw_event,
    make_raw_record,
    collect_sorted_tuples,
)

VALID_EVENT_JSON = json.dumps(make_raw_event())

VALIDATION_CASES = [
    (VALID_EVENT_JSON, None),
    (f" \n{VALID_EVENT_JSON}\t\r\n", None),
    (make_raw_event(event_id=7, user_id=None, product_id=""), None),
    (make_raw_event(context={"session_id": None}, note='a "quoted" \\ word'), None),
    (VALID_EVENT_JSON[:-1] + ', "extra": {"a": 1, "a": 2}}', None),
    ('{"event_type": "hover", ' + VALID_EVENT_JSON[1:], None),
    (b'{"event_id": "\xff"}', "bad_encoding"),
    (b'"\xed\xa0\x80"', "bad_encoding"),
    (b'"\xc0\xaf"', "bad_encoding"),
    ("", "bad_json"),
    ("{bad", "bad_json"),
    ("﻿" + VALID_EVENT_JSON, "bad_json"),
    (VALID_EVENT_JSON.replace('"', "'"), "bad_json"),
    (VALID_EVENT_JSON[:-1] + ",}", "bad_json"),
    (VALID_EVENT_JSON + " x", "bad_json"),
    (VALID_EVENT_JSON + VALID_EVENT_JSON, "bad_json"),
    (f"{VALID_EVENT_JSON},{VALID_EVENT_JSON}", "bad_json"),
    (VALID_EVENT_JSON + ',{"end":true}]}', "bad_json"),
    (VALID_EVENT_JSON + '],"items":[' + VALID_EVENT_JSON, "bad_json"),
    (VALID_EVENT_JSON[:-1] + ', "x": NaN}', "bad_json"),
    (VALID_EVENT_JSON[:-1] + ', "x": 01}', "bad_json"),
    (VALID_EVENT_JSON[:-1] + ', "x": "line\nbreak"}', "bad_json"),
    ("null", "not_object"),
    ("[1]", "not_object"),
    (f"[{VALID_EVENT_JSON}]", "not_object"),
    ('"end"', "not_object"),
    ("1.5", "not_object"),
    ("{}", "missing_field"),
    ({"event_id": "only an id"}, "missing_field"),
    (make_raw_event(session_id=None, user_id=[]), "missing_field"),
    (VALID_EVENT_JSON.replace("event_id", "Event_ID"), "missing_field"),
    (VALID_EVENT_JSON[:-1] + ', "session_id": null}', "missing_field"),
    (make_raw_event(event_id=1.0), "bad_type"),
    (VALID_EVENT_JSON.replace('"e"', "1e2"), "bad_type"),
    (make_raw_event(user_id=True, event_type="hover"), "bad_type"),
    (make_raw_event(session_id={"id": "s"}), "bad_type"),
    (make_raw_event(product_id=["p"]), "bad_type"),
    (make_raw_event(event_type="Purchase", client_timestamp=""), "bad_event_type"),
    (make_raw_event(event_type="search "), "bad_event_type"),
    (make_raw_event(event_type=2), "bad_event_type"),
]

INVALID_TIMESTAMPS = [
    *(
        "",
        "2025",
        "10:00:00",
        "2025-06-27",
        "2025-06-27T10:00",
        "2025-02-29T00:00:00Z",
        "2025-06-27T24:00:00",
    ),
    *(
        "2025-06-27T10:00:60",
        "2025-06-27T10:00:00.",
        "2025-06-27T10:00:00+0200",
        "2025-06-27T10:00:00Z\n",
    ),
    *(
        " 2025-06-27T10:00:00Z",
        "0000-01-01T00:00:00Z",
        "1750000000",
        1750000000.0,
        -1,
        10**10,
        10**30,
        True,
    ),
]

VALID_TIMESTAMPS = {
    "2025-03-01T00:00:00Z": START_TIME,
    "2025-03-01 00:00:00": START_TIME,
    "2025-03-01T05:30:00+05:30": START_TIME,
    "2025-02-28T19:00:00.25-05:00": at(milliseconds=250),
    "2025-03-01T00:00:00.123456999999": at(microseconds=123456),
    int(START_TIME.timestamp()): START_TIME,
    0: datetime(1970, 1, 1, tzinfo=timezone.utc),
}


def validate_payloads(spark, payloads) -> list[dict]:
    records = frame(
        spark,
        schemas.RAW_RECORDS_SCHEMA,
        [make_raw_record(i, payload) for i, payload in enumerate(payloads)],
    )
    return collect_dicts(ingestion.validate_records(records).orderBy("sequence_number"))


def test_reject_reason_is_first_failed_rule(spark):
    payloads = [payload for payload, _ in VALIDATION_CASES]
    assert (
        list(
            zip(
                payloads,
                [row["reject_reason"] for row in validate_payloads(spark, payloads)],
            )
        )
        == VALIDATION_CASES
    )


def test_only_padded_standard_base64_is_decoded(spark):
    payloads = ["a", "e30", "e30=\n", "e3 0=", "e3=0", "====", "-_-_", "e30=e30="]
    records = frame(
        spark,
        schemas.RAW_RECORDS_SCHEMA,
        [(i, "key", START_TIME, payload) for i, payload in enumerate(payloads)],
    )
    assert collect_sorted_tuples(
        ingestion.get_rejected_records(records), "reject_reason"
    ) == [("bad_encoding",)] * len(payloads)


def test_client_timestamps_are_parsed_or_rejected(spark):
    rows = validate_payloads(
        spark,
        [
            make_raw_event(client_timestamp=ts)
            for ts in [*INVALID_TIMESTAMPS, *VALID_TIMESTAMPS]
        ],
    )
    assert [(row["reject_reason"], row["client_timestamp"]) for row in rows] == [
        *[("bad_timestamp", None)] * len(INVALID_TIMESTAMPS),
        *[(None, ts) for ts in VALID_TIMESTAMPS.values()],
    ]


def test_string_ids_are_preserved_and_integer_ids_are_cast_to_string(spark):
    ids = [
        "",
        " ",
        " padded ",
        'say " hi',
        "back\\",
        '\\"',
        "\\u0022",
        "grün 🧺",
        "null",
        "1.5",
        -5,
        2**53 + 1,
        10**50,
    ]
    rows = validate_payloads(spark, [make_raw_event(user_id=value) for value in ids])
    assert [row["user_id"] for row in rows] == [str(value) for value in ids]


def test_pathological_payloads_are_validated_without_raising(spark):
    cases = [
        (make_raw_event(trace="x" * 5_000_000), None),
        (make_raw_event(user_id="\0 \ud800"), None),
        (make_raw_event(client_timestamp="2025-03-01T00:00:00." + "1" * 5000), None),
        (make_raw_event(client_timestamp=10**900), "bad_timestamp"),
        ("[" * 100_000, "bad_json"),
        ('{"event_id":' * 100_000, "bad_json"),
        ('"' + '\\"' * 500_000, "bad_json"),
        ("\0", "bad_json"),
    ]
    payloads, expected_reasons = zip(*cases)
    assert (
        tuple(row["reject_reason"] for row in validate_payloads(spark, payloads))
        == expected_reasons
    )


def test_json_validation_matches_strict_parser_on_fuzzed_payloads(spark):
    def classify_json(text):
        try:
            value = json.loads(text, parse_constant=int)
        except ValueError:
            return "bad_json"
        return "object" if isinstance(value, dict) else "not_object"

    rng = random.Random(1)
    seed_payloads = [
        json.dumps(
            make_raw_event(user_id=12, tags=[1.5e3, None, True, {"k": 'a\\"é'}])
        ),
        '[1, "a", {"b": -0.5}]',
        "12",
    ]
    payloads = []
    for _ in range(6000):
        chars = list(rng.choice(seed_payloads))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 2)] = rng.choice(
                [*"{}[]\",:\\ '0.-e+u/\n", ""]
            )
        payloads.append("".join(chars))
    for payload, row in zip(payloads, validate_payloads(spark, payloads), strict=True):
        reason = row["reject_reason"]
        assert (
            reason if reason in ("bad_json", "not_object") else "object"
        ) == classify_json(payload), payload
        if reason is None:
            assert row["event_id"] == str(json.loads(payload)["event_id"])


def test_malformed_field_does_not_affect_other_fields(spark):
    payloads = [
        b'{"price": "12", "event_id": 5, "event_timestamp": "not set", "server_timestamp": "2025-03-01T01:00:00"}',
        b'{"event_timestamp": "2025-03-01T02:00:00+0200", "price": 3, "event_id": ""}',
        b'{"event_timestamp": "2025-03-01T01:00+01", "server_timestamp": "2025-03-01T00:00:00,5"}',
        b'{"event_id": "cut", "price": 3',
        b'[{"event_id": "listed"}]',
        b"null",
        b"\xff",
    ]
    records = frame(
        spark,
        schemas.PROCESSED_RECORDS_SCHEMA,
        [(i, "s", START_TIME, payload) for i, payload in enumerate(payloads)],
    )
    columns = [
        "sequence_number",
        "is_parsed",
        "event_id",
        "price",
        "event_timestamp",
        "server_timestamp",
    ]
    assert collect_sorted_tuples(ingestion.parse_events(records), *columns) == [
        (0, True, "5", None, None, at(hours=1)),
        (1, True, "", 3.0, START_TIME, None),
        (2, True, None, None, START_TIME, at(milliseconds=500)),
        *[(i, False, None, None, None, None) for i in range(3, 7)],
    ]


def test_event_serialization_round_trips(spark):
    events = frame(
        spark,
        schemas.SILVER_EVENTS_SCHEMA,
        [
            make_event(time=at(microseconds=1), product="", user=" ", price=0.1 + 0.2),
            make_event(session='雑貨 "\\\n', product="p" * 1000, price=1e300),
        ],
    )
    parsed = ingestion.parse_events(ingestion.to_records(events), events.columns)
    assert collect_sorted_tuples(
        parsed, "partition_key", *events.columns
    ) == collect_sorted_tuples(events, F.col("session_id").alias("key"), "*")


def test_enrichment_uses_injected_clock_and_processing_id(spark):
    events = ingestion.get_valid_events(
        frame(spark, schemas.RAW_RECORDS_SCHEMA, [make_raw_record(1, VALID_EVENT_JSON)])
    )
    enriched = ingestion.enrich_events(
        events, now=at(seconds=2), processing_id=F.lit("id")
    )
    assert collect_sorted_tuples(
        enriched, "processing_id", "server_timestamp", "event_timestamp"
    ) == [("id", at(seconds=2), START_TIME)]


def test_large_input_is_decoded_once_in_jvm_without_shuffle(spark):
    plan = get_physical_plan(
        ingestion.get_valid_events(spark.range(10**9).selectExpr("string(id) AS data"))
    )
    assert plan.count("unbase64") == 1
    assert "Exchange" not in plan and "Python" not in plan
