"""Builds a small edge-case dataset: ties, nulls, boundary values, special characters and hot keys.

All rows added here, including the malformed records, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from lakeweir.shop import ADDRESSES, PAYMENTS, PURCHASES
from tests.support import (
    DAY_MS,
    FEBRUARY_9_MS,
    make_envelope,
    make_payload,
    make_records,
)

SPECIAL_CHARS_TEXT = (
    'quote " slash \\ / tab \t line \n bell \x07 unit \x1f del \x7f é 🌿  '
)
MINUTE_MS = 60_000
EXTRACT_TIME = datetime(2024, 3, 12)

# 02:30 on this day falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
DST_GAP_MS = 1_710_037_800_000
PRE_EPOCH_TIME = datetime(1969, 12, 31, 23, 59, 59, 5)


def write_edge_case_data(source_dir, target_dir):
    rows_by_table = {
        "topic_records": _topic_records(),
        "lake_usuarios": _lake_rows(),
        "wal_changes": _log_rows(),
        "usuario_loads": _staged_lines(),
        "checkpoint_files": _checkpoint_files(),
        "doc_files": _document_files(),
        **_source_rows(),
        **_vectors(),
        "lineitem": [
            {"l_orderkey": 1, "l_extendedprice": price, "l_discount": discount}
            for price, discount in [
                (float("nan"), 0.1),
                (float("inf"), 0.1),
                (5.0, float("-inf")),
                (None, 0.0),
            ]
        ],
        "documents": [
            {"doc_id": 10**6 + n, "text": text}
            for n, text in enumerate([None, " \n", "...", "x" * 1500])
        ],
    }
    for path in source_dir.glob("*.parquet"):
        table = pq.read_table(path)
        edge_cases = pa.Table.from_pylist(
            rows_by_table.get(path.stem, []), table.schema
        )
        pq.write_table(pa.concat_tables([table, edge_cases]), target_dir / path.name)


def _make_envelope_with_overrides(**members):
    return json.dumps({"payload": {**make_payload("odd"), **members}}).encode()


def _topic_records():
    rng, start_ms = random.Random(1), FEBRUARY_9_MS
    positions = {
        (start_ms + rng.randrange(40) * 45 * MINUTE_MS, rng.choice([None, *range(30)]))
        for _ in range(400)
    }
    hot_key_changes = [
        make_envelope(
            "hot",
            rng.choice("ccuuuud"),
            ts_ms,
            lsn,
            nome=rng.choice(["a", "a", "A", "", None]),
        )
        for ts_ms, lsn in sorted(positions, key=repr)
    ]
    rng.shuffle(hot_key_changes)
    users = [
        *hot_key_changes,
        *[hot_key_changes[0]] * 150,
        make_envelope(
            "",
            "c",
            nome=SPECIAL_CHARS_TEXT,
            idade=-(2**31),
            created_at=2**63 - 1,
            updated_at=-1,
        ),
        make_envelope("07", "c", DST_GAP_MS, created_at=DST_GAP_MS * 1000),
        make_envelope("dst", "d", DST_GAP_MS + 999),
        make_envelope(12345, nome=7, sobrenome=True),
        make_envelope("tie", "d", start_ms, None),
        make_envelope("escaped", "d")
        .replace(b'"d"', rb'"\u0064"')
        .replace(b'"op"', rb'"\u006fp"'),
        make_envelope("all-null", "c"),
        make_envelope("all-null", "u", start_ms + 1),
        make_envelope("at-moment", "c", start_ms + DAY_MS, nome="just in"),
        make_envelope("at-moment", "u", start_ms + DAY_MS + 1, nome="just out"),
        make_envelope("revived", "d", start_ms + 5),
        make_envelope("revived", "u", start_ms + 4, nome="too old"),
        make_envelope("revived", "c", start_ms + 2 * DAY_MS, nome="back"),
        *(
            make_envelope("editor", "u", start_ms + offset_ms)
            for offset_ms in (0, 60 * MINUTE_MS, 90 * MINUTE_MS + 1, 30 * MINUTE_MS)
        ),
        _make_envelope_with_overrides(
            op="d",
            before={"id": "both"},
            after={"id": "other", "nome": "ignored", "updated_at": 1},
        ),
        _make_envelope_with_overrides(
            source=None, transaction={"id": "t", "total_order": 3}
        ),
        _make_envelope_with_overrides(
            ts_ms=start_ms + 7,
            after={
                "id": "odd",
                "numero": "undeclared here",
                "Nome": None,
                "a.b": {"c": 1},
            },
        ),
        *(
            _make_envelope_with_overrides(**{field: "text"})
            for field in ("before", "after", "source", "transaction", "ts_ms")
        ),
        *(
            _make_envelope_with_overrides(
                after={"id": "odd", "idade": age, "nome": "kept"}
            )
            for age in ("41", 27.5, 2**31, "", [1], True)
        ),
        *(
            _make_envelope_with_overrides(ts_ms=ts_ms)
            for ts_ms in (None, -1, 253_402_300_800_000, 2**63)
        ),
        *(_make_envelope_with_overrides(op=op) for op in (None, "U", "", "t")),
        _make_envelope_with_overrides(source={"xmin": "x"}),
        _make_envelope_with_overrides(op="d"),
        json.dumps(make_payload("bare", idade="x")).encode(),
        json.dumps({**make_payload("bare", "d"), "payload": None}).encode(),
        json.dumps({**make_payload("bare"), "payload": 5}).encode(),
        make_envelope("trailing") + b" junk",
        make_envelope("twice") + b"," + make_envelope("twice"),
        make_envelope("cut")[:-1],
        make_envelope("quotes").replace(b'"', b"'"),
        b"[" + make_envelope("array") + b"]",
        *(
            b"",
            b"null",
            b"{}",
            b"5",
            b'"text"',
            b'{"payload":[]}',
            b'{"payload":{}}',
            None,
        ),
    ]
    purchases = [
        make_envelope(
            "hot",
            rng.choice("cuuuud"),
            ts_ms=start_ms + n // 2,
            lsn=n,
            valor=rng.choice(["1,5", "-2.25", "R$ 3", None]),
            status_pedido=rng.choice(["Criado", "Enviado", None]),
            metodo_pagamento=f"method {n}",
        )
        for n in rng.sample(range(120), 120)
    ]
    return [
        *make_records(users, first_offset=10_000),
        *make_records(
            [*purchases, make_envelope("p", idade="undeclared here")],
            PURCHASES.topic(),
            10_000,
        ),
        *make_records(
            [make_envelope("a", numero="x"), make_envelope("hot", numero=1)],
            ADDRESSES.topic(),
            10_000,
        ),
        *make_records([make_envelope("hot", updated_at=5)], PAYMENTS.topic(), 10_000),
        *make_records([make_envelope("elsewhere")], "postgres.usuario.Usuario"),
    ]


def _lake_rows():
    def make_row(row_id, ts_ms, day, op="u", **values):
        time_columns = {"ts_unix": ts_ms / 1000, "year": 2024, "month": 2, "day": day}
        return {"id": row_id, "op": op, "ts_ms": ts_ms, **time_columns, **values}

    return [
        make_row("tie", FEBRUARY_9_MS, 9, nome="loses to the change"),
        make_row("hot", FEBRUARY_9_MS + 90 * MINUTE_MS, 8, nome="a"),
        make_row("hot", FEBRUARY_9_MS + 90 * MINUTE_MS, 9, nome="later date"),
        make_row(
            "editor", FEBRUARY_9_MS + DAY_MS - 1, 9, nome="newer than the changes"
        ),
        make_row(
            "odd op", FEBRUARY_9_MS, 9, "D", created_at=2**62, updated_at=-(2**62)
        ),
        make_row(
            "far",
            FEBRUARY_9_MS,
            3,
            month=1,
            created_at=-62_135_596_800_000_000,
            updated_at=2**62,
        ),
        make_row("wrong seconds", FEBRUARY_9_MS + 11 * DAY_MS, 20, ts_unix=0.0),
        make_row("marker", FEBRUARY_9_MS - DAY_MS, 8, "d", nome="left on the marker"),
        make_row("marker", DST_GAP_MS, 10, "c", month=3, created_at=DST_GAP_MS * 1000),
    ]


def _log_rows():
    def make_row(table, row_id, op="c", delay=timedelta(0), **values):
        identifiers = {
            "schema_name": table.split(".")[0],
            "table_name": table.split(".")[1],
        }
        after_image = {f"new_{identifiers['table_name']}": values or None}
        return {
            "tx_id": 1,
            "commit_ts": EXTRACT_TIME + delay,
            "op": op,
            "row_id": row_id,
            **identifiers,
            **after_image,
        }

    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    edge_case_times = {"created_at": datetime(1, 1, 1), "updated_at": DST_GAP_TIME}
    rows = [
        make_row(
            "usuario.usuario", "early", delay=-microsecond, nome="before the snapshot"
        ),
        make_row(
            "usuario.usuario",
            SPECIAL_CHARS_TEXT,
            nome=SPECIAL_CHARS_TEXT,
            sobrenome="",
            **edge_case_times,
        ),
        make_row("usuario.usuario", "no image", "u"),
        make_row(
            "usuario.usuario", "hot", "u", day, nome="later commit, earlier position"
        ),
        *(
            make_row("usuario.usuario", "hot", "u", 999 * microsecond, idade=n)
            for n in range(80)
        ),
        make_row("usuario.usuario", "tie", "d", nome="ignored"),
        make_row("usuario.endereco", "moves", usuario_id="hot"),
        make_row("usuario.endereco", "moves", "u", usuario_id="no image"),
        make_row("usuario.endereco", "hot home 1", "u", usuario_id=None, numero=1),
        make_row("compras.compras", "twice", usuario_id="hot", valor=" 1,5 "),
        make_row("compras.compras", "twice", delay=day, valor="1e3"),
        *(
            make_row("compras.pagamento", "x", delay=delay, compra_id="twice")
            for delay in (-microsecond, 0 * day, day, day + microsecond)
        ),
        *(
            make_row(
                "compras.pagamento", f"retry {n}", delay=n * day / 20, compra_id="twice"
            )
            for n in range(60)
        ),
        make_row("compras.pagamento", "no purchase"),
    ]
    rows_with_lsn = [{**values, "lsn": 2 * 10**15 + n} for n, values in enumerate(rows)]
    return rows_with_lsn + rows_with_lsn[::3]


def _staged_lines():
    ages = [
        " +7 ",
        "-0",
        "0" * 30 + "5",
        "2147483648",
        "-2147483648",
        "7\n",
        "\t7",
        "1 2",
        "７",
        "1.0",
        "",
        "+",
    ]
    timestamps = [
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "2024-03-10 02:30:00.5",
        "2024-01-01T00:00:00",
    ]
    timestamps += [
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01 00:00:00.1234567",
        "2024-1-1",
        "2024-01-01\n",
    ]
    lines = [
        *({"id": f"age {n}", "idade": age} for n, age in enumerate(ages)),
        *(
            {"id": f"time {n}", "created_at": timestamp}
            for n, timestamp in enumerate(timestamps)
        ),
        *({"id": f"long {size}", "nome": "🌿" * size} for size in (255, 256)),
        {"id": "again", "idade": "bad"},
        *({"id": "again", "nome": str(n)} for n in range(40)),
        *[{"id": None}] * 20,
        {"id": "hot"},
    ]
    return [{**line, "line_id": 10**6 + n} for n, line in enumerate(lines)]


def _checkpoint_files():
    def make_offset_log(*end_offsets, metadata='{"batchTimestampMs":5}'):
        topic_offsets = {
            "postgres.usuario.usuario": dict(enumerate(end_offsets)),
            "gone": {"9": 1},
        }
        return f"v1\n{metadata}\n" + json.dumps(topic_offsets)

    text_by_path = {
        **{
            f"long/offsets/{n}": make_offset_log(n % 7, *([n] if n % 3 else []))
            for n in range(60)
        },
        **{f"long/commits/{n}": None for n in range(0, 59, 2)},
        "blank/offsets/9": make_offset_log(1, metadata=""),
        "blank/offsets/10": "v1\n{}\n{}",
        "blank/offsets/11": make_offset_log(3, metadata="{}") + "\n",
        "blank/commits/11": "v1",
        "blank/commits/12": "v1",
        "broken/offsets/0": make_offset_log(1),
        "broken/offsets/1": make_offset_log(2) + "}",
        "broken/offsets/2": make_offset_log("two"),
        "broken/offsets/3": make_offset_log(3).replace("v1", "v2"),
        "commits only/commits/4": "v1",
        "leftovers/offsets/01": make_offset_log(1),
        "leftovers/offsets/1\n": make_offset_log(1),
        "leftovers/nested/offsets/1": make_offset_log(1),
    }
    first_record_ts = datetime(2024, 3, 1) + timedelta(seconds=10_000)
    return [
        {
            "file_path": f"checkpoint/{path}",
            "modified_at": first_record_ts + timedelta(seconds=n % 61),
            "file_text": text,
        }
        for n, (path, text) in enumerate(text_by_path.items())
    ]


def _document_files():
    versions = [
        ("empty", 0, b""),
        ("pages", 0, "\f \fthird 🌿\r\n\f".encode()),
        ("book", 0, "\f".join(f"page {n}. " * 150 for n in range(30)).encode()),
        ("shortened", 0, b"one\ftwo"),
        ("shortened", 0, b"one"),
        ("removed", 1, None),
        ("removed", 0, b"arrives late"),
        ("spoiled", 0, b"fine"),
        ("spoiled", 1, "olá".encode("latin-1")),
    ]
    return [
        {
            "file_id": 10**6 + n,
            "file_path": path,
            "modified_at": EXTRACT_TIME + timedelta(days),
            "file_bytes": data,
        }
        for n, (path, days, data) in enumerate(versions)
    ]


def _source_rows():
    base_time = datetime(2024, 2, 9)
    amounts = [
        "1,5",
        " -0.05 ",
        "999999999999.99",
        "1000000000000",
        "1.",
        ".5",
        "1.234",
        "+1",
        "1\n",
        "１",
        "",
        None,
    ]
    purchases = [
        {
            "id": f"hot purchase {n}",
            "usuario_id": "hot" if n % 5 else None,
            "valor": amounts[n % len(amounts)],
            "metodo_pagamento": [" PIX ", "", " ", "\tpix", None][n % 7 % 5],
            "status_pagamento": "Pago",
            "created_at": (
                base_time + timedelta(minutes=15 * n, microseconds=-(n % 2))
                if n % 11
                else None
            ),
        }
        for n in range(150)
    ]
    return {
        "usuario": [
            {
                "id": "hot",
                "nome": SPECIAL_CHARS_TEXT,
                "created_at": DST_GAP_TIME,
                "updated_at": PRE_EPOCH_TIME,
            },
            {"id": "all-null"},
            {"id": "tie"},
            {"id": "overlong", "email": "x" * 256},
        ],
        "endereco": [
            *(
                {"id": f"hot home {n}", "usuario_id": "hot", "estado": f" s{n}"}
                for n in range(40)
            ),
            {"id": "of a refused user", "usuario_id": "overlong"},
            {"id": "of a deleted user", "usuario_id": "dst"},
            {"id": "tie", "usuario_id": "tie"},
        ],
        "compras": [
            *purchases,
            {"id": "erased", "usuario_id": "tie"},
            {"id": "refused", "usuario_id": "overlong"},
        ],
        "pagamento": [
            *(
                {"id": f"retry {n}", "compra_id": "erased", "status": "Rejeitado"}
                for n in range(100)
            ),
            {"id": "of a refused purchase", "compra_id": "refused"},
        ],
    }


def _vectors():
    unit_vector = [1.0] + [0.0] * 63
    edge_cases = [
        None,
        [],
        unit_vector[:63],
        [*unit_vector, 0.0],
        [0.0] * 64,
        [-0.0] * 64,
    ]
    edge_cases += [
        [value, *unit_vector[1:]]
        for value in (None, float("nan"), float("inf"), float("-inf"), 1e6)
    ]
    texts = [None, "{question} %s", " "]
    question_fields = {"source_id": 99, "question_text": "{context} s?"}
    passages = [
        {
            "passage_id": 10**6 - n,
            "source_id": 99,
            "passage_text": texts[n % 3],
            "embedding": vector,
        }
        for n, vector in enumerate(edge_cases + [unit_vector] * 60)
    ]
    questions = [
        {
            "question_id": 10**6 + n,
            "asked_at": DST_GAP_TIME,
            **question_fields,
            "embedding": vector,
        }
        for n, vector in enumerate([*edge_cases, unit_vector])
    ]
    return {"passages": passages, "questions": questions}
