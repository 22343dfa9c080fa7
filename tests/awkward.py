"""Small edge-case versions of all input tables, with low cardinality so ties, duplicates and nulls are common.

All companies, speakers and texts are synthetic, and the malformed JSON lines are intentional.
The data is skewed: one ticker and one call each account for about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from callpulse.schema import (
    FEED_LINES_SCHEMA,
    MEASURES,
    REVISIONS_SCHEMA,
    SAVED_REQUESTS_SCHEMA,
    UTTERANCE_COLUMNS,
)
from tests.build import NAN, make_arrow_table

TICKERS = ["HOT"] * 5 + [
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    "CCC",
    "aaa",
    " AAA",
    "",
    "ÉÉ",
    "𝔸",
    "ﬁ",
    "hot ",
]
TOPICS = ["Guidance | Outlook", "Margins", "eCommerce", "Rivals' Moves", "Unselected"]
LABELS = [*TOPICS, *TOPICS, "margins", "", None]
CONFIDENCES = [
    0.9,
    0.9,
    0.95,
    0.95,
    1.0,
    0.8999999,
    0.7,
    0.5,
    0.0,
    -0.2,
    1.5,
    NAN,
    None,
]
SCORES = [0.0, 0.5, 1.25, 2.0, 2.125, 3.0, 3.0, 3.5, 3.75, 9.0, NAN]
SPEAKERS = [
    "Ann Lee",
    "ann lee",
    "Ann Lee",
    "Bo Ek",
    "Cy Om",
    "Di Ax",
    "Ed Ur",
    "Operator",
    "",
]
TEXTS = [
    "Thank you.",
    "thank you.",
    "",
    " padded ",
    'She said "no", then\r\nleft \\ early',
    "Layoffs, LAYOFFS and a shortage.",
    "No shortages; impairment2 of 市场 📈",
    "restructuring-plan for the café",
]


def _row(rng: random.Random) -> dict:
    day = date(
        rng.choice([2008, 2019, 2020, 2020, 2021, 2022, 2024]),
        rng.randint(1, 12),
        rng.choice([1, 28]),
    )
    quarter = f"Q{(day.month + 2) // 3}"
    loaded_at = datetime(day.year, day.month, day.day) + timedelta(
        days=rng.choice([0, 0, 0, -1, 30, 31, 400])
    )
    is_hot_key = rng.random() < 1 / 3
    tags = [
        {"label": rng.choice(LABELS), "score": rng.choice(CONFIDENCES)}
        for _ in range(rng.randint(0, 4))
    ]
    return {
        "id": 1 if is_hot_key else rng.randint(-2, 30),
        "sequence": rng.randint(4000, 4200) if is_hot_key else rng.randint(-2, 25),
        "ticker": rng.choice(TICKERS),
        "label": rng.choice(
            ["question", "answer", "answer", "presentation", "operator", "Answer"]
        ),
        "date": day,
        "quarter": rng.choice(["Q1", "Q2", "Q3", "Q4", "q4"]),
        "year": day.year + rng.randint(0, 1),
        "speaker": rng.choice(SPEAKERS),
        "title": rng.choice(["CEO", " ceo ", "CFO", "\tCFO", " ", ""]),
        "text": rng.choice(TEXTS),
        "fs_stress_score": (
            rng.choice(SCORES) if rng.random() < 0.7 else rng.randint(0, 4095) / 1024
        ),
        "calendar_year": day.year if rng.random() < 0.97 else day.year + 2,
        "calendar_quarter": quarter if rng.random() < 0.97 else "Q1",
        "calendar_year_quarter": (
            f"{day.year} {quarter}"
            if rng.random() < 0.94
            else rng.choice(
                ["2019Q3", "2019 q3", "2019 Q5", "2020 Q1\n", "2020 Q1 ", "Q4 2021", ""]
            )
        ),
        "created_at": loaded_at
        + timedelta(
            minutes=rng.choice([0, 30, 60, 91]), microseconds=rng.choice([0, 0, 1])
        ),
        "topics": tags + [None] * (rng.random() < 0.05),
    }


def _with_nulls(rng: random.Random, row: dict, null_rate: float = 0.03) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _generate_utterances(rng: random.Random) -> list[dict]:
    rows = [_with_nulls(rng, _row(rng)) for _ in range(1500)]
    for original in rng.choices(rows[:300], k=700):
        other = _with_nulls(rng, _row(rng), 0.1)
        rows.append(
            {
                **original,
                **{
                    name: other[name]
                    for name in rng.sample(UTTERANCE_COLUMNS, rng.randint(0, 3))
                },
            }
        )
    rng.shuffle(rows)
    return rows


def _generate_revisions(rng: random.Random) -> list[dict]:
    rows = []
    for revision_id in range(250):
        kind = rng.choice(["upsert"] * 5 + ["delete"] * 3 + ["UPSERT", None])
        change = {
            "revision_id": revision_id,
            "change_kind": kind,
            "revised_at": datetime(2025, 1, rng.randint(1, 3)),
        }
        position = {
            "id": rng.choice([2, 3, 4, 5, 99, None]),
            "sequence": rng.randint(0, 15),
        }
        rows.append(
            change
            | ({} if kind == "delete" else _with_nulls(rng, _row(rng)))
            | position
        )
    return rng.sample(rows + rows[:40], 290)


def _generate_payload(rng: random.Random) -> str | None:
    row = {
        name: value
        for name, value in _with_nulls(rng, _row(rng)).items()
        if rng.random() < 0.97
    }
    corruptions = [{}] * 8 + [
        {"date": "2023-02-30"},
        {"year": "soon"},
        {"topics": "none"},
        {"audio": {"id": "x"}},
    ]
    fields = list({**row, **rng.choice(corruptions)}.items())
    rng.shuffle(fields)
    line = json.dumps(
        dict(fields),
        default=lambda value: value.isoformat(),
        ensure_ascii=rng.random() < 0.5,
    )
    return rng.choice(
        [line] * 12
        + [line[:-9], line + " more", f"[{line}]", "null", "try again", "  ", "", None]
    )


def _generate_feed_lines(rng: random.Random) -> list[dict]:
    received_at = datetime(2025, 1, 1)
    rows = [
        {
            "line_id": i,
            "file_name": f"file-{i % 3}",
            "received_at": received_at,
            "payload": _generate_payload(rng),
        }
        for i in range(150)
    ]
    return rng.sample(rows + rows[:30], 180)


def _generate_request(rng: random.Random) -> dict:
    tickers = [*TICKERS, "NONE", None]
    groups = [
        _with_nulls(
            rng,
            {"name": rng.choice(["A", "B", ""]), "tickers": rng.choices(tickers, k=3)},
            0.15,
        )
        for _ in range(rng.choice([0, 1, 2, 3, 3, 4]))
    ]
    return {
        "ticker_groups": groups + [None] * (rng.random() < 0.2),
        "topics": rng.choices(LABELS, k=rng.randint(0, 9)),
        "start_year": rng.choice([2007, 2019, 2020, 2021] * 4 + [999]),
        "start_quarter": rng.choice(["Q1", "Q3"] * 8 + ["q1"]),
        "end_year": rng.choice([2020, 2021, 2024, 9999]),
        "end_quarter": rng.choice(["Q2", "Q4"]),
        "threshold": rng.choice([0.0, 0.5, 0.9, 1.0, None] * 4 + [NAN, 90.0]),
        "measure": rng.choice([*MEASURES, None] * 4 + ["Count"]),
        "grouping_by": rng.choice(
            ["Topics", "Groups", "Topics and Groups", None] * 4 + ["topics"]
        ),
    }


def _generate_lookup_tables(rng: random.Random) -> dict[str, pa.Table]:
    dates = [
        None,
        date(2019, 1, 1),
        date(2020, 6, 28),
        date(2021, 1, 1),
        date(2024, 3, 1),
    ]
    group_names = ["Defensive", "Growth", "", "Süd"]
    members = [
        {
            "group_no": rng.randint(1, 3),
            "group_name": rng.choice(group_names),
            "ticker": ticker,
        }
        for ticker in [*TICKERS[5:-1], *TICKERS[5:9], "SILENT"]
    ] + [{"group_no": 2, "group_name": "Defensive", "ticker": "HOT"}] * 2
    company_periods = [
        {
            "ticker": ticker,
            "sector": rng.choice(["Fuels", "Retail", None]),
            "industry": rng.choice(["Core", "Core", "Services", None]),
            "valid_from": rng.choice(dates[:4]),
            "valid_to": rng.choice([None, *dates]),
        }
        for ticker in TICKERS[:-2] * 2
    ]
    chain = [(f"C{n:02d}", f"C{n + 1:02d}") for n in range(20)] + [
        ("C20", "BBB"),
        ("aaa", "C03"),
        ("HOT", "HOT"),
    ]
    cycle = [
        ("", "R3"),
        ("R1", "R2"),
        ("R2", "R3"),
        ("R3", "R4"),
        ("R4", "R5"),
        ("R5", "R1"),
    ]
    swap = [("CCC", "ÉÉ"), ("ÉÉ", "CCC")]
    forks = [("AAA", new) for new in ("C10", "C11", "R2", None)] * 2
    ticker_changes = [
        {"old_ticker": old, "new_ticker": new, "changed_on": rng.choice(dates)}
        for old, new in chain + cycle + swap + forks
    ]
    families = ["financial", "sustainability"]
    catalog = [
        {
            "topic": topic,
            "topic_family": rng.choice(families),
            "selected": topic != "Unselected",
        }
        for topic in [*TOPICS, "Unused"]
    ]
    member_schema = pa.schema(
        {"group_no": pa.int32(), "group_name": pa.string(), "ticker": pa.string()}
    )
    return {
        "group_members": pa.Table.from_pylist(members, member_schema),
        "companies": pa.Table.from_pylist(company_periods + company_periods[:3]),
        "ticker_changes": pa.Table.from_pylist(ticker_changes),
        "topic_catalog": pa.Table.from_pylist(catalog),
    }


def write_edge_case_tables(
    output_dir: Path, seed: int = 7, empty: bool = False
) -> None:
    """Write all input tables to `output_dir`. If `empty` is set, write the schemas with no rows."""
    rng = random.Random(seed)
    request_bodies = [_with_nulls(rng, _generate_request(rng), 0.02) for _ in range(60)]
    requests = [
        {"request_id": request_id, "submitted_at": datetime(2025, 1, 1), **body}
        for request_id, body in enumerate(request_bodies + request_bodies[:10] * 2)
    ]
    tables = {
        "utterances": make_arrow_table(_generate_utterances(rng)),
        "utterance_revisions": make_arrow_table(
            _generate_revisions(rng), REVISIONS_SCHEMA
        ),
        "feed_lines": make_arrow_table(_generate_feed_lines(rng), FEED_LINES_SCHEMA),
        "saved_requests": make_arrow_table(requests, SAVED_REQUESTS_SCHEMA),
        **_generate_lookup_tables(rng),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
