"""Tests for topic discovery and speaker entity resolution against known ground truth. All names and texts are synthetic."""

import random
from collections import Counter

import pytest

from callpulse.plans.calls.identity import resolve_speaker_identities
from callpulse.plans.topics.discovery import discover_topics
from callpulse.schema import PERIOD_COL
from tests.build import NAN, passage, table
from tests.compare import group_rows

COMMON_WORDS = "we the our and quarter growth think year of to business plan".split()
THEMES = {
    4.0: "harbour freight container customs dock vessel".split(),
    1.5: "satellite orbit launchpad antenna payload booster".split(),
}


def test_discovers_injected_themes_with_passage_counts_and_mean_scores(spark):
    rng = random.Random(6)
    rows = []
    expected = Counter()

    def add_passage(words: list[str], **fields) -> None:
        rows.append(
            passage(
                len(rows), text=" ".join(rng.sample(COMMON_WORDS, 5) + words), **fields
            )
        )

    for _ in range(600):
        add_passage(
            rng.sample(["margin", "price", "cost", "mix"], 2), tags=[("Margins", 0.95)]
        )
    for _ in range(100):
        add_passage([], tags=[])
    for _ in range(240):
        score = rng.choice(list(THEMES))
        period = rng.choice(["2020 Q1", "2020 Q2"])
        tags = rng.choice(
            [None, [], [("Margins", 0.3)], [("Other", 0.99)], [(None, None)]]
        )
        add_passage(rng.sample(THEMES[score], 3), score=score, period=period, tags=tags)
        expected[frozenset(THEMES[score]), period, score] += 1
    boilerplate_rows = [
        passage(-i, text="Please hold, lines are muted.", tags=None)
        for i in range(1, 300)
    ]
    invalid_rows = [
        {**passage(tags=None), "text": None},
        passage(text="harbour dock", period="2020 Q5", tags=None),
    ]

    catalog_df = spark.createDataFrame([("Margins",)], "topic string")
    themes = discover_topics(
        table(spark, rows + rows[-50:] + boilerplate_rows + invalid_rows), catalog_df
    ).collect()
    actual = {
        (
            frozenset(row.keywords.split(", ")),
            row[PERIOD_COL],
            row.mean_score,
        ): row.passage_count
        for row in themes
    }
    assert actual == expected
    assert all(row.keywords.startswith(row.theme) for row in themes)


def test_merges_name_variants_and_separates_people_with_same_name(spark):
    # (true identity, call ID, ticker, name spelling, passage label)
    appearances = [
        ("chief of AAA", 1, "AAA", "Zoë O'Hara", "presentation"),
        ("chief of AAA", 2, "AAA", "Zoë O'Hara", "answer"),
        ("chief of AAA", 3, "aaa ", " ZOE\u0308\u00a0O’HARA", "answer"),
        ("chief of AAA", 4, "NEW", "Dr. Zoe OHara", "answer"),
        ("chief of AAA", 4, None, "O'Hara, Zoë", None),
        ("deputy of AAA", 1, "AAA", "Bo Ek", "answer"),
        ("deputy of AAA", 4, "NEW", "Bo  Ek", "answer"),
        ("namesake at BBB", 5, "BBB", "Zoë O'Hara", "answer"),
        ("deputy of BBB", 5, "BBB", "Bo Eck", "answer"),
        ("child of that deputy", 5, "BBB", "Bo Eck, Jr.", "answer"),
        ("child of that deputy", 6, "BBB", "Bo Eck Jr", "answer"),
        ("analyst", 1, "AAA", "Cy Strauß", "question"),
        ("analyst", 5, "BBB", "CY STRAUSS", "question"),
        ("analyst", 8, "DDD", "Cy Strauß", None),
        ("analyst's namesake", 7, "CCC", "Cy Strauß", "presentation"),
    ]
    rows = [
        passage(
            call_id,
            sequence,
            ticker,
            speaker=spelling,
            label=label,
            score=[1.0, 2.0, 3.0, 6.0, NAN][sequence % 5],
        )
        for sequence, (_, call_id, ticker, spelling, label) in enumerate(appearances)
    ]
    result = resolve_speaker_identities(
        table(spark, rows * 2 + [passage(speaker=None)])
    ).collect()

    ground_truth = {
        (call_id, ticker, spelling): person
        for person, call_id, ticker, spelling, _ in appearances
    }
    clusters = [
        [ground_truth[row.id, row.ticker, row.speaker] for row in person_rows]
        for person_rows in group_rows(result, "person_id").values()
    ]
    assert sorted(clusters) == sorted(
        [person] * count for person, count in Counter(ground_truth.values()).items()
    )
    chief_row = next(row for row in result if row.id == 3)
    assert (chief_row.person_name, chief_row.role, chief_row.baseline_count) == (
        "Zoë O'Hara",
        "officer",
        4,
    )
    assert chief_row.baseline_mean == pytest.approx(3.0)


def test_merges_rare_typos_and_unambiguous_initials_but_not_similarly_named_colleagues(
    spark,
):
    # (ticker, name spelling, occurrence count, expected canonical name)
    name_variants = [
        ("AAA", "Marta Lindgren", 20, "Marta Lindgren"),
        ("AAA", "Marta Lindgern", 1, "Marta Lindgren"),
        ("AAA", "Marta Lindgre", 2, "Marta Lindgren"),
        ("AAA", "Martha Lindgren", 1, "Marta Lindgren"),
        ("AAA", "Marty Lindgren", 9, "Marty Lindgren"),
        ("BBB", "Marta Lindgrem", 1, "Marta Lindgrem"),
        ("AAA", "Ann Lee", 20, "Ann Lee"),
        ("AAA", "Ann Leee", 1, "Ann Lee"),
        ("AAA", f"{'Maximiliana ' * 8}Roth", 10, f"{'Maximiliana ' * 8}Roth"),
        ("AAA", f"{'Maximiliana ' * 8}Rot", 1, f"{'Maximiliana ' * 8}Roth"),
        ("AAA", "M. Lindgren", 1, "M. Lindgren"),
        ("CCC", "Petra Nyholm", 9, "Petra Nyholm"),
        ("CCC", "P. Nyholm", 8, "Petra Nyholm"),
        ("CCC", "Petra K. Nyholm", 3, "Petra Nyholm"),
        ("CCC", "B. Nyholm", 1, "B. Nyholm"),
        ("CCC", "Ivo A. Kern", 10, "Ivo A. Kern"),
        ("CCC", "Ivo B. Kern", 1, "Ivo B. Kern"),
        ("CCC", "Ivo Kern", 2, "Ivo Kern"),
        ("AAA", "Otto Falk II", 10, "Otto Falk II"),
        ("AAA", "Otto Falk III", 1, "Otto Falk III"),
        ("AAA", "Unknown Speaker 1", 10, "Unknown Speaker 1"),
        ("AAA", "Unknown Speaker 2", 1, "Unknown Speaker 2"),
    ]
    rows = [
        passage(call_id, sequence, ticker, speaker=spelling, label="answer")
        for call_id, (ticker, spelling, count, _) in enumerate(name_variants)
        for sequence in range(count)
    ]
    result = resolve_speaker_identities(table(spark, rows)).collect()
    assert {row.speaker: row.person_name for row in result} == {
        spelling: canonical_name for _, spelling, _, canonical_name in name_variants
    }


def test_links_tickers_sharing_two_officers_and_splits_analysts_by_coverage(spark):
    officers_by_ticker = {
        "OLD": ["Abe", "Max", "Nia", "Zed"],
        "NEW": ["Bea", "Max", "Nia", "Yan"],
        "FAR": ["Abe", "Yan"],
    }
    rows = [
        passage(call_id, sequence, ticker, speaker=name, label="answer")
        for call_id, (ticker, names) in enumerate(officers_by_ticker.items())
        for sequence, name in enumerate(names)
    ]
    coverage = [
        ("OIL", "Energy Analyst"),
        ("GAS", "Senior Energy Analyst"),
        ("GAS", "Research Director"),
        ("SUN", "research director"),
        ("ANY", None),
        ("TOY", "Retail Analyst"),
    ]
    for call_id, (ticker, title) in enumerate(coverage, start=10):
        rows.append(
            passage(
                call_id, 1, ticker, speaker="John Smith", label="question", title=title
            )
        )
    rows_by_person = group_rows(
        resolve_speaker_identities(table(spark, rows)).collect(), "person_id"
    )
    assert {
        person_id: sorted(row.ticker for row in person_rows)
        for (person_id,), person_rows in rows_by_person.items()
    } == {
        "abe@FAR": ["FAR"],
        "abe@NEW": ["OLD"],
        "bea@NEW": ["NEW"],
        "max@NEW": ["NEW", "OLD"],
        "nia@NEW": ["NEW", "OLD"],
        "yan@FAR": ["FAR"],
        "yan@NEW": ["NEW"],
        "zed@NEW": ["OLD"],
        "john smith@analyst: energy analyst": ["ANY", "GAS", "GAS", "OIL", "SUN"],
        "john smith@analyst: retail analyst": ["TOY"],
    }
