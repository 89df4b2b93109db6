"""Synthetic business dataset covering the edge cases the table schemas allow. All text is fictional test data."""

import csv
import hashlib
import io
import random
from datetime import datetime, timedelta

from keepsight.sources.schemas import (
    ARCHIVE_SCHEMA,
    RAW_TABLES,
    SCORE_LOG_SCHEMA,
    ColumnKind,
)
from tests.support import append_parquet_file

ACCOUNT_COUNT = 90

_ROW_COUNTS = {
    "subscriptions": 330,
    "feature_usage": 1500,
    "support_tickets": 300,
    "churn_events": 60,
}
_KEY_COUNTS = {
    "account_id": ACCOUNT_COUNT + 8,
    "subscription_id": 240,
    "usage_id": 1400,
    "ticket_id": 280,
}

_INVALID_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30",
    "03/14/2024",
    "2024-03-05 24:00:00",
    "2024-3-5",
    "2024-03-05 10:15",
]
_EDGE_TIMES = [
    "2024-07-01",
    "2024-06-30 23:59:59",
    "2024-09-29",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "\u00a02024-01-01T00:00:00\u2003",
    "\t2022-11-30\n",
]
_TRUE_FLAGS = ["True", " yes ", "1", "\u3000TRUE\n"]
_NON_TRUE_FLAG_VALUES = ["False", "no", "0", None, "", "t", "1.0", "false "]
_TEXT_VALUES_BY_COLUMN = {
    "account_name": [
        'Acme, "the" firm',
        "Line\nbreak",
        "back\\slash",
        "Ünïcode 🙂",
        "carriage\r\nreturn",
    ],
    "industry": [
        "Retail",
        "Retail",
        "retail",
        "Retail ",
        "Énergie",
        "It's `odd`.x",
        "\U0001f680",
        "\uff21",
    ],
    "country": ["US", "US", "NA", "de"],
    "referral_source": ["ads", "organic", "${ads}"],
    "plan_tier": ["Basic", "Basic", "Basic", "Pro", "Pro", "pro"],
    "billing_frequency": ["monthly", "annual", "Monthly", "annual "],
    "feature_name": [
        "search",
        "search",
        "export",
        "Search",
        "chart",
        "inbox",
        " chart",
    ],
    "priority": ["low", "medium", "high", "urgent", "URGENT"],
    "churn_reason": ["price", "unknown", "Price"],
    "feedback_text": ['She said ""no""', "two\n\nparagraphs,", '"', "x" * 9000],
}


def _random_timestamp(rng):
    if rng.random() < 0.2:
        return rng.choice(_INVALID_TIMES + _EDGE_TIMES * 2)
    timestamp = datetime(2024, 12, 31, 18) - timedelta(
        days=int(740 * rng.random() ** 1.5), hours=rng.randrange(3) * 7
    )
    return timestamp.strftime(
        rng.choice(["%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"])
    )


def _random_value(rng, column, kind):
    if kind is ColumnKind.TIME:
        return (
            None
            if column == "end_date" and rng.random() < 0.5
            else _random_timestamp(rng)
        )
    if kind is ColumnKind.FLAG:
        return rng.choice(_TRUE_FLAGS + _NON_TRUE_FLAG_VALUES)
    if rng.random() < 0.06:
        return None
    if kind is ColumnKind.KEY:
        return f"{column[0].upper()}-{0 if rng.random() < 1 / 3 else rng.randrange(_KEY_COUNTS[column])}"
    if kind is ColumnKind.INTEGER:
        return rng.choice(
            [0, -1, rng.randrange(50), rng.randrange(50), rng.randrange(5000)]
        )
    if kind is ColumnKind.REAL:
        return rng.choice(
            [
                float("nan"),
                0.0,
                -2.5,
                0.125,
                rng.randrange(4000) / 8,
                rng.randrange(40) / 8,
            ]
        )
    return rng.choice([*_TEXT_VALUES_BY_COLUMN[column], ""])


def _generate_rows(rng, spec, count):
    rows = [
        {name: _random_value(rng, name, kind) for name, kind in spec.columns.items()}
        for _ in range(count)
    ]
    return rows + rows[: count // 10]


def _render_csv(rng, spec, rows):
    header = rng.sample([*spec.columns, "note"], len(spec.columns) + rng.randrange(2))
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "", "\ufeff", line_end, "\ufeff" + line_end]))
    writer.writerow(header)
    for row in rows:
        dirty_values = [
            "NA",
            "#N/A N/A",
            "+7",
            "1e2",
            " 3",
            "1,5",
            "9" * 20 + "x",
            "None",
        ]
        fields = [
            rng.choice(dirty_values) if rng.random() < 0.04 else row.get(name)
            for name in header
        ]
        writer.writerow(
            rng.choice([fields] * 12 + [fields[:-2], [*fields, ""], [*fields, "extra"]])
        )
        buffer.write(line_end * (rng.random() < 0.05))
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def _generate_export_files(rng):
    texts = {"drop/_READY": ""} | dict.fromkeys(
        ["drop/read me.txt", "drop/prices.csv", "x/accounts.CSV"], "a,b\n1,2\n"
    )
    for spec in RAW_TABLES:
        texts[f"empty/{spec.name}.csv"] = ""
        texts[f"{spec.name}.csv"] = _render_csv(rng, spec, [])
        for batch in range(4):
            texts[f"drop/batch {batch}+%/{spec.name}.csv"] = _render_csv(
                rng, spec, _generate_rows(rng, spec, 14)
            )
    texts["late/feature_usage.csv"] = (
        "usage_id,subscription_id,usage_date\nU-late,S-1,2025-01-20\n"
    )
    return [
        {
            "file_path": path,
            "delivered_at": datetime(2025, 1, 1 + rng.randrange(3)),
            "file_text": text,
        }
        for path, text in texts.items()
    ]


def _generate_checksum_lines(rng, files):
    lines = [
        "",
        " \t",
        "# comment",
        " #indented path",
        "abc",
        "abc \u00a0",
        "abc no such file ",
    ]
    for file in files[:-3] + files[:2]:
        digest = hashlib.sha256(file["file_text"].encode()).hexdigest()
        declared_digest = rng.choice([digest, digest.upper(), f"  {digest}", "0" * 64])
        lines.append(
            declared_digest + rng.choice([" ", "  ", "\t"]) + file["file_path"]
        )
    return [
        {"line_id": line_id, "line_text": line}
        for line_id, line in enumerate(lines, start=1)
    ]


def _generate_score_log(rng):
    groups = [
        (model, split)
        for model in ("usage_net", "rules/v2")
        for split in ("train", "validation", "test")
    ] * 6
    rows = []
    for score_id in range(800):
        model, split = rng.choice([*groups, ("pilot", "test"), ("usage_net", "Test")])
        edge_case_score = rng.choice(
            [None, float("nan"), -0.1, 1.5, 0.0, -0.0, 1.0, 0.5, 0.41]
        )
        rows.append(
            {
                "score_id": score_id * 7 % 800,
                "model_name": model,
                "split_name": split,
                "account_id": _random_value(rng, "account_id", ColumnKind.KEY),
                "score": rng.choice(
                    [
                        edge_case_score,
                        rng.random(),
                        rng.random(),
                        rng.randrange(101) / 100,
                    ]
                ),
                "scored_at": datetime(
                    2024, 12, 1 + rng.randrange(4), rng.choice([0, 23])
                ),
            }
        )
    single_row_group = {
        "model_name": "lonely",
        "split_name": "validation",
        "account_id": "A-0",
        "score": 0.3,
    }
    return [*rows, rows[0] | single_row_group | {"score_id": 800}]


def write_edge_case_dataset(data_dir, seed=7):
    """Write all eight tables as three Parquet files each and return the data directory path."""
    rng = random.Random(seed)
    tables = {
        spec.name: (
            spec.raw_schema,
            _generate_rows(rng, spec, _ROW_COUNTS.get(spec.name, 100)),
        )
        for spec in RAW_TABLES
    }
    schema, accounts = tables["accounts"]
    tables["accounts"] = schema, [
        row | {"account_id": f"A-{n}"} for n, row in enumerate(accounts[:ACCOUNT_COUNT])
    ]
    files = _generate_export_files(rng)
    tables["export_files"] = ARCHIVE_SCHEMA, files
    tables["checksum_lines"] = (
        "line_id bigint, line_text string",
        _generate_checksum_lines(rng, files),
    )
    tables["score_log"] = SCORE_LOG_SCHEMA, _generate_score_log(rng)
    for table, (schema, rows) in tables.items():
        for part in range(3):
            append_parquet_file(data_dir, table, schema, rows[part::3])
    return str(data_dir)
