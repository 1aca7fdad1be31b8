"""Column helpers on small hand-made rows, including odd ones (blanks, tokens, bad values)."""

import pytest
from pyspark.sql import functions as F

from curatorium.functions import text as X


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_fold_and_booleans(spark):
    vals = ["", " nan ", "NaN", "None", "<NA>", "NULL", "NA", "x", " keep ", None]
    assert one_col(spark, vals, X.fold_null) == [None] * 7 + ["x", " keep ", None]
    bools = ["True", " t ", "TRUE", "1", "yes", "Y", "false", "0", "no", "on", None]
    assert one_col(spark, bools, X.read_bool) == [True] * 6 + [False] * 4 + [None]


def test_identifiers_pad_without_cutting(spark):
    vals = ["12", "12.0", "0000123_2", "CAS123", None, "1234567890", "12.5"]
    got = one_col(spark, vals, lambda c: F.struct(*X.clean_identifier(c, 9)))
    assert [tuple(g) for g in got] == [
        ("000000012", False), ("000000012", False), ("000000123", False), ("000000123", True),
        ("000000000", False), ("1234567890", False), ("000000125", True)]


@pytest.mark.parametrize("text,expected", [
    ("2021-03-04", ("2021-03-04", 1)), ("2021-03", ("2021-03", 2)), ("1892", ("1892", 3)),
    ("9/1/1908", ("1908-09-01", 1)), ("January 16, 1979", ("1979-01-16", 1)), ("march 2, 1950", ("1950-03-02", 1)),
    ("2021-02-30", (None, None)), ("16 VII 1979", (None, None)), ("2021-13", (None, None)),
])
def test_dates(spark, text, expected):
    got = one_col(spark, [text], lambda c: F.struct(*X.parse_date(c)))[0]
    assert tuple(got) == expected


def test_coordinates(spark):
    vals = ["35.59", "15° 8' 60\" S", "18° 58.800' S", "131° 1.200' E", "junk", None]
    got = [tuple(r) for r in one_col(spark, vals, lambda c: F.struct(*X.parse_coordinate(c)))]
    assert got[0] == (35.59, 0, False)
    assert got[1][0] == pytest.approx(-15.15) and got[1][1:] == (1, False)
    assert got[2][0] == pytest.approx(-18.98) and got[2][1] == 2
    assert got[3][0] == pytest.approx(131.02) and got[3][1] == 2
    assert got[4] == (None, 0, True)
    assert got[5] == (None, 0, False)


def test_roman_numerals_and_apostrophes(spark):
    vals = ["16 VII 1979", "XI.1908", "MCMXC", "IV", "no caps", None]
    assert one_col(spark, vals, X.roman_to_decimal) == ["16 7 1979", "11.1908", "1990", "4", "no caps", None]
    quotes = ["it''s", "a'''b", "x'y"]
    assert one_col(spark, quotes, X.collapse_double_apostrophes) == ["it's", "a'''b", "x'y"]


def test_qualifiers_are_whole_tokens(spark):
    vals = ["cf. alba", "vel aff. rubra", "aff. x sec. y", "alba cf.", "cfx. alba", None]
    assert one_col(spark, vals, X.qualifier_of) == ["cf.", "vel aff.", "sec.", "cf.", None, None]
    assert one_col(spark, vals, X.strip_qualifiers)[:5] == ["alba", "rubra", "x y", "alba", "cfx. alba"]
