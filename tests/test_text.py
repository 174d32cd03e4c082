"""Tests for parsing raw text into timestamps, numbers, categories and keys. Malformed inputs are synthetic."""

import sys
import unicodedata
from datetime import date, datetime

from stormwarden.functions.sql import literal
from stormwarden.functions.text import (
    category,
    code,
    entity_key,
    parse_number,
    parse_time,
)
from stormwarden.operators.frames import create_local_frame


def apply_text_rule(spark, rule, texts):
    df = create_local_frame(spark, [(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", rule("text")).collect())


def test_parse_time(spark):
    expected = {
        "2021-03-05": datetime(2021, 3, 5),
        "2021-03-05T14:10:00.000": datetime(2021, 3, 5, 14, 10),
        "\xa02020-02-29 23:59:59.123456\t": datetime(2020, 2, 29, 23, 59, 59, 123456),
        "2024-09-08T00:30:00": datetime(2024, 9, 8, 0, 30),
    }
    invalid = [
        None,
        "",
        "sin fecha",
        "2021",
        "2021-3-5",
        "2021-02-30",
        "0000-01-01",
        "05/03/2021",
        "٢٠٢١-٠٣-٠٥",
    ]
    invalid += [
        f"2021-03-05T{time}"
        for time in (
            "",
            "14:10",
            "24:00:00",
            "10:00:60",
            "10:00:00Z",
            "10:00:00.1234567",
        )
    ]
    expected |= dict.fromkeys(invalid)
    assert apply_text_rule(spark, parse_time, expected) == expected


def test_parse_number(spark):
    expected = {
        "22.5": 22.5,
        " -3\n": -3.0,
        "+.5": 0.5,
        "1.": 1.0,
        "2E2": 200.0,
        "\u20031e-2\xa0": 0.01,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            ".",
            "NaN",
            "Infinity",
            "-1e999",
            "N/D",
            "21,5",
            "3d",
            "3f",
            "0x1p3",
            "1 2",
        ]
    )
    assert apply_text_rule(spark, parse_number, expected) == expected


def test_entity_key_normalization(spark):
    expected = {
        "Bogotá": "BOGOTA",
        "BUCARAMANGA": "BUCARAMANGA",
        "Río Negro": "RIO NEGRO",
        "\tpen\u0303a\xa0\ufb01na ": "PENA FINA",
        "San  Gil": "SAN  GIL",
        "Łódź straße": "ŁODZ STRASSE",
        "null": "NULL",
        " \u0301\xa0": None,
        None: None,
    }
    assert apply_text_rule(spark, entity_key, expected) == expected


def test_entity_key_matches_nfkd_for_every_decomposable_character(spark):
    def normalize_key(text):
        base_chars = (
            char
            for char in unicodedata.normalize("NFKD", text)
            if unicodedata.category(char)[0] != "M"
        )
        return "".join(base_chars).upper()

    # Restrict to Unicode 3.2 characters, which normalize identically across JVM and Python versions.
    characters = map(chr, range(sys.maxunicode + 1))
    names = [
        f"a{character}z"
        for character in characters
        if unicodedata.ucd_3_2_0.decomposition(character)
    ]
    assert len(names) > 5000
    assert apply_text_rule(spark, entity_key, names) == {
        name: normalize_key(name) for name in names
    }


def test_category_preserves_accents_and_collapses_whitespace(spark):
    expected = {
        " caída \t de\xa0rocas ": "CAÍDA DE ROCAS",
        "Inundacion": "INUNDACION",
        "  ": None,
        None: None,
    }
    assert apply_text_rule(spark, category, expected) == expected


def test_code_preserves_internal_whitespace(spark):
    expected = {"\xa0cdmb\t": "CDMB", "c  a": "C  A", "": None}
    assert apply_text_rule(spark, code, expected) == expected


def test_sql_literals_round_trip(spark):
    values = [
        "O'Hara",
        "back\\slash\\n",
        "${env:HOME}",
        "100%_\n",
        "",
        -0.1,
        5e-324,
        float("inf"),
        -7,
        True,
        None,
    ]
    values += [date(1, 1, 1), [[1.5, 2.0], [3.0]]]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
