"""Tests that check column expressions against Python's text handling. The edge-case strings are synthetic."""

import csv
import random
import sys

import pytest
from pyspark.sql import functions as F

from reelrank.functions import numbers
from reelrank.functions.names import fold
from reelrank.functions.text import WHITE_SPACE, delimited_fields, strip, tokens
from tests.support import add_line_numbers, table


def evaluate(spark, column_fn, texts):
    result_df = table(
        spark, add_line_numbers(texts), "line_no BIGINT, text STRING"
    ).select("line_no", column_fn(F.col("text")))
    return [value for _, value in sorted(result_df.collect())]


def generate_random_texts(alphabet, count=3000):
    rng = random.Random(7)
    return ["".join(rng.choices(alphabet, k=rng.randrange(10))) for _ in range(count)]


def test_whitespace_matches_python_isspace():
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_strip_and_tokens_match_python_strip_and_split(spark):
    texts = [
        f"{char}a{char}{char}b{char}" for char in map(chr, range(0x3100))
    ] + generate_random_texts("aé" + WHITE_SPACE)
    assert evaluate(spark, lambda _: strip("text"), texts) == [
        text.strip() for text in texts
    ]
    assert evaluate(spark, tokens, texts) == [text.split() for text in texts]


@pytest.mark.parametrize("separator", [",", "|", "\t", "^"])
def test_delimited_fields_match_python_csv_reader(spark, separator):
    texts = generate_random_texts(f'ab"""\\ ,{separator}\N{LINE SEPARATOR}')
    expected = [next(csv.reader([text], delimiter=separator)) for text in texts]
    assert (
        evaluate(spark, lambda text: delimited_fields(text, separator), texts)
        == expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    assert evaluate(spark, delimited_fields, ['1,"' + 'a"",' * 200_000 + '",2']) == [
        ["1", 'a",' * 200_000, "2"]
    ]


@pytest.mark.parametrize("separator", ["", ",,", '"', "x"])
def test_invalid_separators_are_rejected(spark, separator):
    with pytest.raises(ValueError, match="cannot separate"):
        delimited_fields(F.col("text"), separator)


@pytest.mark.parametrize(
    ("reader", "good", "bad"),
    [
        (
            numbers.int32,
            {"02": 2, "+2": 2, "-2147483648": -(2**31)},
            ["2147483648", "2.0", " 2", "2\n", "٣", "-"],
        ),
        (numbers.unsigned_id, {"07": 7, "9" * 18: 10**18 - 1}, ["+7", "0" * 19, ""]),
        (
            numbers.finite_decimal,
            {"1e-3": 0.001, ".5": 0.5, "-5.E1": -50.0},
            ["NaN", "inf", "1e999", "1d", "0x1p3"],
        ),
        (
            numbers.rating,
            {"7.5": 7.5, "10": 10.0},
            ["7,5", "7.", ".5", "100", "-1", "n/a", ""],
        ),
        (numbers.calendar_year, {"0999": 999, "2004": 2004}, ["999", "????", "20040"]),
    ],
)
def test_numeric_parsers_accept_valid_formats_and_return_null_otherwise(
    spark, reader, good, bad
):
    assert evaluate(spark, reader, [*good, *bad]) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_fold_lowercases_and_strips_accents_and_punctuation(spark):
    names = ["Łódź, Jr.", "ØST-e\N{COMBINING ACUTE ACCENT}", "Ыар ライ", "..."]
    assert evaluate(spark, fold, names) == ["lodzjr", "oste", "ыарライ", ""]
