"""Test column expressions against hand-computed expected values."""

import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import lit

from rimcast.functions import cells, names, paths, scoring
from rimcast.functions.transliteration import ascii_spelling
from tests.support.data import evaluate_expression
from tests.support.plain_pages import strip_accents

CASES = {
    cells.integer: {
        "+7": 7,
        "00": 0,
        " -3 ": -3,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(["2147483648", "3.0", "1e2", "", "n/a", "-", "٣", "1 2"]),
    },
    cells.number: {
        ".500": 0.5,
        "-1.": -1.0,
        " +2.25 ": 2.25,
        **dict.fromkeys([".", "1.2.3", "1e3", "NaN", "Infinity", "7d", "0x1p3", ""]),
    },
    cells.clock_minutes: {
        "35:12": 35.12,
        "18": 18.0,
        "1:2:3": None,
        "Did Not Play": None,
    },
    cells.short_date: {
        "Tue, Oct 24, 2023": date(2023, 10, 24),
        "Mon, Feb 29, 2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["Wed, Feb 29, 2023", "Oct 24, 2023", "Tue, Oct 24, 2023 7pm", "soon"]
        ),
    },
    cells.long_date: {
        "December 5, 1999": date(1999, 12, 5),
        "May 32, 1999": None,
        "unknown": None,
    },
    cells.leading_date: {
        "202310240ANT": date(2023, 10, 24),
        **dict.fromkeys(["202302300ANT", "2023102", "000001010ANT", "+2023102400"]),
    },
    cells.first_integer: {"30, 12": 30, "7": 7, ",1": None},
    cells.height_cm: {
        "6-7": 201,
        "6-3": 190,
        "2-1": 64,
        **dict.fromkeys(["6", "6-", "999999999-0"]),
    },
    cells.weight_kg: {"220": 100, "219.5": 100, "heavy": None, "9" * 400: None},
    cells.before_dash: {
        "Out (Knee) - sore - a week": "Out (Knee) ",
        "Out": "Out",
        "-x": "",
    },
    cells.after_dash: {
        "Out (Knee) - sore - a week": " sore - a week",
        "Out": None,
        "Out-": "",
    },
    paths.file_name: {
        "/a.b/c.html": "c.html",
        "D:\\a/b\\c.html": "c.html",
        "c": "c",
        "a/": "",
    },
    paths.stem: {"ANT.html": "ANT", "ANT.html.bak": "ANT.html", "ANT": "ANT"},
    names.without_two_way_suffix: {"Al Bo (TW) ": "Al Bo", "Al (TW) Bo": "Al (TW) Bo"},
    names.loose_spelling: {" AL Bo ": "al bo", "ÉMILE": "Émile"},
    names.plain_spelling: {
        "Søren Šarić": "Soren Saric",
        "S\u030cWeiß ": "SWeiss ",
        "Юй": "Юи",
    },
    ascii_spelling: {
        "Søren S\u030carić Æbel": "Soren Saric AEbel",
        "Тимофей Жуков": "Timofei Zhukov",
        "Ёж Щукин Љубић ЮЛЯ Її": "Iozh Shchukin Ljubitsh IuLIa Yiyi",
        "Γιάννης Θεός Ξάνθος ψυχή": "Giannes Theos Ksanthos psukhe",
        "Þór Işık O’Neal": "Thor Isik O'Neal",
        "김민수": "gimminsu",
        "わたなべ": "watanabe",
        "გიორგი": "giorgi",
        "王": "u738b",
        "": "",
    },
    scoring.position_group: {"SG-PG": "G", "c-f": "F", "C": "C", "N/A": None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    cases = CASES[function] | {None: None}
    assert dict(zip(cases, evaluate_expression(spark, function, list(cases)))) == cases


def test_strict_positions_default_to_center(spark):
    positions = ["PG", "SG", "SF", "PF", "G", "pg", "SG-PG", None]
    assert (
        "".join(evaluate_expression(spark, scoring.strict_position_group, positions))
        == "GGFFCCCC"
    )


def test_season_starts_after_september_first(spark):
    game_dates = [
        date(2021, 1, 1),
        date(2023, 9, 1),
        date(2023, 9, 2),
        date(2024, 10, 1),
    ]
    assert evaluate_expression(spark, scoring.season_of, game_dates) == [
        2023,
        2023,
        2024,
        2024,
    ]
    assert evaluate_expression(
        spark, lambda game_date: scoring.season_of(game_date, 2025), game_dates[2:]
    ) == [2024, 2025]


def test_real_minutes_converts_seconds_to_fractional_minutes(spark):
    assert evaluate_expression(
        spark, cells.real_minutes, [35.12, 0.3, 18.0]
    ) == pytest.approx([35.2, 0.5, 18])


def test_name_normalization_handles_unicode_3_2_characters(spark):
    all_chars = (chr(code_point) for code_point in range(1, sys.maxunicode))
    assigned_chars = [
        c for c in all_chars if unicodedata.ucd_3_2_0.category(c)[0] != "C"
    ]
    chunks = [
        "".join(assigned_chars[start : start + 500])
        for start in range(0, len(assigned_chars), 500)
    ]
    assert evaluate_expression(spark, names.plain_spelling, chunks) == [
        strip_accents(text) for text in chunks
    ]
    assert all(
        text.isascii() for text in evaluate_expression(spark, ascii_spelling, chunks)
    )


def test_fantasy_score_is_null_on_int32_overflow(spark):
    stats = dict.fromkeys([*scoring.POSITIVE_STATS, "tov", "fga", "fg3a", "fta"], 1) | {
        "pts": 2**31 - 1
    }
    stats_df = spark.range(1).withColumns(
        {name: lit(value) for name, value in stats.items()}
    )
    result = stats_df.withColumns(scoring.fantasy_scores()).first()
    assert (result.fantasy_plus, result.fantasy_minus, result.fantasy) == (
        None,
        1,
        None,
    )
