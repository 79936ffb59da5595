"""Fuzz envelope decoding with randomly corrupted records, using Python's JSON parser as the reference."""

import json
import random
from collections import Counter

from lakeweir.operators.envelope import (
    SOURCE_FIELDS,
    TRANSACTION_FIELDS,
    decode_records,
    decode_distinct_changes,
    wrap_bare_payloads,
)
from lakeweir.shop import TABLES
from lakeweir.sources.datasets import read_parquet
from tests.support import (
    make_envelope,
    make_dataset_df,
    make_payload,
    make_records,
    collect_tuples,
)

FUZZ_NUMBERS = [0, -1, 2**31 - 1, 2**31, -(2**63), 2**63, 1.0, 1e300]
FUZZ_VALUES = [None, "", "x", "d", "41", *FUZZ_NUMBERS, True, [], [{}], {}, {"id": 1}]
FUZZ_BYTES = [b"", *(bytes([byte]) for byte in b'"\\,:{}[]0-e \n\x00\xff\xc3')]


def matches_type(value, dtype):
    if value is None or dtype == "string":
        return True
    if isinstance(dtype, dict):
        return isinstance(value, dict) and all(
            matches_type(value.get(name), field_type)
            for name, field_type in dtype.items()
        )
    limit = 2**31 if dtype == "int" else 2**63
    return type(value) is int and -limit <= value < limit


def reference_reject_reason(value, table):
    try:
        envelope = json.loads(value.decode())
    except ValueError:
        return "malformed"
    if not isinstance(envelope, dict):
        return "malformed"
    if not isinstance(payload := envelope.get("payload"), dict):
        return "no_payload"
    row_schema = table.wire_columns
    payload_schema = {
        "before": row_schema,
        "after": row_schema,
        "source": SOURCE_FIELDS,
        "transaction": TRANSACTION_FIELDS,
    }
    if not matches_type(payload, {**payload_schema, "ts_ms": "bigint"}):
        return "mistyped"
    if payload.get("op") not in ("r", "c", "u", "d"):
        return "bad_op"
    if payload.get("ts_ms") is None or not 0 <= payload["ts_ms"] < 253_402_300_800_000:
        return "no_time"
    image = payload.get("before" if payload["op"] == "d" else "after") or {}
    return "no_id" if image.get("id") is None else None


def make_corrupted_envelope(rng):
    payload = make_payload(
        "a", rng.choice("cd"), nome="é\n", idade=3, numero=4, expira_em=5, updated_at=6
    )
    envelope = {
        "schema": {"fields": [1, {"a": "b"}]},
        "payload": {**payload, "transaction": {"total_order": 1}},
    }
    for _ in range(rng.randrange(3)):
        parent = envelope
        name = rng.choice(list(envelope))
        while parent[name] and isinstance(parent[name], dict) and rng.random() < 0.85:
            parent, name = parent[name], rng.choice(list(parent[name]))
        parent[name] = json.loads(json.dumps(rng.choice(FUZZ_VALUES)))
    value = json.dumps(envelope, ensure_ascii=rng.random() < 0.5).encode()
    for _ in range(rng.choice([0, 0, 1, 2])):
        position = rng.randrange(len(value) + 1)
        value = (
            value[:position]
            + rng.choice(FUZZ_BYTES)
            + value[position + rng.randrange(2) :]
        )
    return value


def test_fuzzed_record_validation_matches_reference(spark):
    rng = random.Random(8)
    values = [make_corrupted_envelope(rng) for _ in range(3000)]
    rows = [
        record for table in TABLES for record in make_records(values, table.topic())
    ]
    raw_df = make_dataset_df(spark, "topic_records", rows)
    decoded_rows = collect_tuples(
        decode_records(raw_df), "topic", "record_value", "valid", "fault"
    )

    tables_by_topic = {table.topic(): table for table in TABLES}
    for topic, value, is_valid, reason in decoded_rows:
        assert (reason, is_valid) == (
            reference_reject_reason(value, tables_by_topic[topic]),
            reason is None,
        ), value
    assert (
        len(decoded_rows) == len(rows)
        and len(Counter(reason for *_, reason in decoded_rows)) == 7
    )


def test_dead_letter_reject_reasons_match_reference(spark, large_dir):
    dead_letters_df = read_parquet(
        spark, f"{large_dir}/dead_letters.parquet", "topic_records"
    ).dropna(subset="record_value")
    tables_by_topic = {table.topic(): table for table in TABLES}
    for topic, value, reason in collect_tuples(
        decode_records(dead_letters_df), "topic", "record_value", "fault"
    ):
        assert reason == reference_reject_reason(value, tables_by_topic[topic]), value


def test_non_strict_json_is_rejected_as_malformed(spark):
    # These corrupted records are synthetic.
    envelope = make_envelope("a", nome="NAME", idade=12)
    malformed = [
        envelope.replace(b"NAME", b"\xe9"),
        envelope.replace(b"NAME", b"line\nbreak"),
        envelope.replace(b"12", b"NaN"),
        envelope.replace(b"12", b"012"),
        envelope.replace(b"12", b"12,"),
        envelope.replace(b"12", b"12 /* note */"),
        envelope + b"]}",
        envelope + b',"more":1',
        b"\xef\xbb\xbf" + envelope,
    ]
    decoded_df = decode_records(
        make_dataset_df(
            spark,
            "topic_records",
            make_records([b" \n" + envelope + b"\t", *malformed]),
        )
    )
    assert collect_tuples(decoded_df, "record_offset", "valid", "fault") == [
        (0, True, None),
        *((offset, False, "malformed") for offset in range(1, len(malformed) + 1)),
    ]


def test_text_injected_around_envelope_cannot_escape_json_wrapper(spark):
    # These corrupted records are synthetic.
    rng = random.Random(4)
    envelope = make_envelope("a")
    tokens = [
        *b'] } [ { , : " 1 null {} "x" "items" ],"x":[1 ],"items":[ ],"complete":true} ]}'.split(),
        b" ",
        envelope,
    ]
    values = [
        b"".join(
            [
                *rng.choices(tokens, k=rng.choice([0, 0, 0, 2])),
                envelope,
                *rng.choices(tokens, k=n % 5),
            ]
        )
        for n in range(6000)
    ]
    decoded_df = decode_records(
        make_dataset_df(spark, "topic_records", make_records(values))
    )
    for value, is_valid, reason in collect_tuples(
        decoded_df, "record_value", "valid", "fault"
    ):
        assert (reason, is_valid) == (
            reference_reject_reason(value, TABLES[0]),
            reason is None,
        ), value


def test_only_valid_bare_payloads_are_recovered(spark):
    payloads = [
        make_payload("a"),
        make_payload("a"),
        make_payload("b", "d"),
        make_payload("mistyped", idade="x"),
        make_payload(None),
    ]
    values = [
        *(json.dumps(payload).encode() for payload in payloads),
        make_envelope("wrapped"),
        None,
    ]
    recovered_df = decode_distinct_changes(
        wrap_bare_payloads(
            make_dataset_df(spark, "topic_records", make_records(values))
        )
    )
    assert collect_tuples(recovered_df, "id", "op") == [("a", "u"), ("b", "d")]
