"""Tests for parsing monetary amounts, dates and durations from free text."""

import json
import random
from datetime import date

import pytest

from filmloom.operators.normalize import (
    normalize_dates,
    normalize_durations,
    normalize_money,
)
from filmloom.plans import queries
from filmloom.plans.infoboxes import FREE_TEXT_FIELDS, MONEY_RULES
from filmloom.session import create_small_df
from filmloom.statements import load_statement
from tests.support import assert_matches_sql, numbered_records, write_tables

# Each case is (input, expected box office, expected budget).
MONEY_CASES = [
    ("$12.5 million", 12_500_000, 12_500_000),
    ("$ 2 billion", 2e9, 2e9),
    ("$2\N{NO-BREAK SPACE}billion", 2e9, 2e9),
    ("$3 millon", 3e6, 3e6),
    ("$3 milion", None, None),
    ("$1,234,567", 1_234_567, 1_234_567),
    (["$4 million", "(US)"], 4e6, 4e6),
    ("$10–12 million", 12e6, 12e6),
    ("$6 million-plus", 6e6, 6e6),
    ("$5 million (1998–99)", None, None),
    ("$5 million\n(1998–99)", 5e6, 5e6),
    ("$5 million\r(1998–99)", None, None),
    ("$5 Million", None, 5e6),
    ("$5[1] million", None, 5e6),
    ("HK$3 million", 3e6, 3e6),
    ("$1.234", 1.234, 1.234),
    ("$1,234 million", None, None),
    ("$1,234,567 million", 1234, 1234),
    ("$1,234,567 Million", 1_234_567, 1234),
    ("$1.234.567", None, None),
    ("$500", None, None),
    ("$5000000", None, None),
    ("£3 million", None, None),
    ("$\N{ARABIC-INDIC DIGIT THREE} million", None, None),
    (5_000_000, None, None),
    (None, None, None),
]

DATE_CASES = [
    ("July 14, 1996", date(1996, 7, 14)),
    ("July\N{NO-BREAK SPACE}14,\N{NO-BREAK SPACE}1996", date(1996, 7, 14)),
    ("1996-07-14", date(1996, 7, 14)),
    ("1996🎬07/14", date(1996, 7, 14)),
    ("July 1996", date(1996, 7, 1)),
    ("14 July 1996", date(1996, 7, 1)),
    ("july 1996", date(1996, 1, 1)),
    ("July 4, 1996", date(1996, 1, 1)),
    ("1996-07-04", date(1996, 1, 1)),
    (["1995 (festival)", "July 14, 1996"], date(1995, 1, 1)),
    ("0007", date(7, 1, 1)),
    ("February 31, 1996", None),
    ("1996-00-14", None),
    ("May 0000", None),
    ("TBA", None),
    (1996, None),
    (None, None),
]

DURATION_CASES = [
    ("102 minutes", 102),
    ("102m", 102),
    ("1 hour 30 minutes", 90),
    ("1h 30m", 90),
    ("2 hrs", 120),
    ("1 hour, 30 minutes", 60),
    ("1.5 hours", 300),
    ("90–100 minutes", 100),
    (["95 minutes", "120 minutes"], 95),
    ("unknown", 0),
    ("90 Minutes", 0),
    (90, 0),
    (None, None),
]


def normalized(spark, values, normalize, **options):
    json_df = create_small_df(
        spark, [[json.dumps(value)] for value in values], "cell string"
    )
    normalized_df = normalize(
        json_df.selectExpr("parse_json(cell) AS cell"), "cell", **options
    )
    return [row.cell for row in normalized_df.collect()]


@pytest.mark.parametrize(("field", "place"), [("box_office", 1), ("budget", 2)])
def test_normalize_money(spark, field, place):
    texts = [case[0] for case in MONEY_CASES]
    amounts = normalized(spark, texts, normalize_money, **MONEY_RULES[field])
    assert list(zip(texts, amounts, strict=True)) == [
        (case[0], case[place]) for case in MONEY_CASES
    ]


@pytest.mark.parametrize(
    ("normalize", "cases"),
    [(normalize_dates, DATE_CASES), (normalize_durations, DURATION_CASES)],
)
def test_normalize_dates_and_durations(spark, normalize, cases):
    texts = [text for text, _ in cases]
    assert list(zip(texts, normalized(spark, texts, normalize), strict=True)) == cases


def test_extracts_amount_at_end_of_long_text(spark):
    assert normalized(spark, ["word " * 50_000 + "$7 million"], normalize_money) == [
        7e6
    ]


TEXT_FRAGMENTS = (
    "$|$|$|1|12|234|,567|.890|.|,| | |\xa0|\n|\r|-|–|million| million| Billion|millon|[3]|a"
    "|July |May|14, |31, |1996|0000|-07|-02|-30|/19|h|hours|m|min"
).split("|")


@pytest.mark.parametrize(
    "query",
    [
        queries.parse_box_office,
        queries.parse_budgets,
        queries.parse_release_dates,
        queries.parse_running_times,
    ],
)
def test_parsing_fuzzed_text_matches_reference_sql(spark, tmp_path, query):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9))) for _ in range(4000)
    ]
    records = [
        json.dumps(dict.fromkeys(FREE_TEXT_FIELDS.values(), text)) for text in texts
    ]
    data_dir = write_tables(tmp_path, infoboxes=numbered_records(records))
    assert_matches_sql(query(spark, data_dir), load_statement(query.__name__), data_dir)
