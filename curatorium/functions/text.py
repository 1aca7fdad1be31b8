"""Column expressions that clean transcribed text: null tokens, booleans, identifiers, dates,
coordinates, elevations, Roman numerals and name qualifiers.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text values a transcription batch uses for "no value"; compared after trimming.
NULL_TOKENS = ("", "nan", "NaN", "None", "<NA>", "NULL", "NA")

# Spellings of true; any other text is false.
TRUE_WORDS = ("true", "t", "1", "yes", "y")

# Identification qualifiers, in rising precedence: when several appear, the last one listed wins.
QUALIFIERS = ("cf.", "aff.", "vel aff.", "sec.")

# Titles that may be written into a collector's first or last name.
TITLES = ("Dr.", "Mr.", "Mrs.", "Ms.", "Prof.", "jr.", "Jr.", "Sr.", "sr.", "II", "III", "IV")

# English month names, for dates written as 'Month D, YYYY'.
MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december")

_WS = r"[\s ]"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters trimmed from both ends of text values.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(c) -> Column:
    """Remove white space (tabs and newlines included) at both ends."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def fold_null(c) -> Column:
    """Null when the trimmed value is one of the null tokens, else the value unchanged."""
    c = col_(c)
    return F.when(strip_ws(c).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def blank_to_null(c) -> Column:
    """The trimmed value, or null when it is empty."""
    t = strip_ws(c)
    return F.when(t != "", t)


def is_blank(c) -> Column:
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def read_bool(c) -> Column:
    """True for a word in `TRUE_WORDS` in any case (trimmed), null for null, false otherwise."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(strip_ws(c)).isin(*TRUE_WORDS))


def pad_digits(digits: Column, width: int) -> Column:
    """Left-pad with zeros to `width`; a longer value is kept whole, never cut."""
    return F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))


def pad_if_digits(c, width: int = 9) -> Column:
    """Trim; when the rest is all digits, left-pad it to `width` (no cutting); otherwise keep it."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[0-9]+$"), pad_digits(t, width)).otherwise(t)


def _try_double(c) -> Column:
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def to_number(c) -> Column:
    """The trimmed text read as a double, null when it is not a number."""
    return _try_double(c)


def to_long(c) -> Column:
    """The trimmed text read as a whole number ('12' or '12.0'), else null."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.regexp_replace(t, r"\.0*$", "").try_cast("bigint"))


def clean_identifier(c, width: int = 9) -> tuple[Column, Column]:
    """(padded identifier, bad flag) of one identifier column.

    Trim; drop a trailing '_N' suffix; a decimal with zero fraction gives its integer digits;
    otherwise only the digit characters are kept.  Null or no digits gives '0'.  `bad` is true when
    a non-digit character other than the suffix or a zero fraction was dropped.
    """
    t = F.regexp_replace(strip_ws(c), r"_[0-9]+$", "")
    zero_fraction = t.rlike(r"^[0-9]+\.0*$")
    digits = F.when(zero_fraction, F.regexp_extract(t, r"^([0-9]+)", 1)).otherwise(F.regexp_replace(t, r"[^0-9]", ""))
    digits = F.regexp_replace(digits, r"^0+(?=.)", "")
    value = F.when(digits.isNull() | (digits == ""), F.lit("0")).otherwise(digits)
    bad = F.coalesce(~zero_fraction & t.rlike(r"[^0-9]"), F.lit(False))
    return pad_digits(value, width), bad


def parse_date(c, with_month_only: bool = True) -> tuple[Column, Column]:
    """(text, precision) of a transcribed date; null for unreadable or impossible dates.

    Forms: YYYY-MM-DD (1), YYYY-MM (2), YYYY (3), M/D/YYYY (1) and 'Month D, YYYY' (1).
    """
    t = strip_ws(c)
    iso = F.try_to_date(t, "yyyy-MM-dd")
    iso_ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & iso.isNotNull()
    ym_ok = t.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    y_ok = t.rlike(r"^[0-9]{4}$")
    us = F.regexp_extract(t, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 0) != ""
    us_date = F.try_to_date(F.concat_ws("-", F.regexp_extract(t, r"/([0-9]{4})$", 1),
                                        F.lpad(F.regexp_extract(t, r"^([0-9]{1,2})/", 1), 2, "0"),
                                        F.lpad(F.regexp_extract(t, r"^[0-9]{1,2}/([0-9]{1,2})/", 1), 2, "0")),
                            "yyyy-MM-dd")
    month_name = F.lower(F.regexp_extract(t, r"^([A-Za-z]+)\s+[0-9]{1,2},\s*[0-9]{4}$", 1))
    months = F.create_map(*[x for i, m in enumerate(MONTHS, start=1) for x in (F.lit(m), F.lit(i))])
    month_no = F.try_element_at(months, month_name)
    named_date = F.try_to_date(F.concat_ws(
        "-", F.regexp_extract(t, r"([0-9]{4})$", 1), F.lpad(month_no.cast("string"), 2, "0"),
        F.lpad(F.regexp_extract(t, r"\s([0-9]{1,2}),", 1), 2, "0")), "yyyy-MM-dd")
    full = (F.when(iso_ok, iso).when(us, us_date).when(month_no.isNotNull(), named_date))
    text = F.when(full.isNotNull(), F.date_format(full, "yyyy-MM-dd"))
    prec = F.when(full.isNotNull(), F.lit(1))
    if with_month_only:
        text = text.when(ym_ok, t)
        prec = prec.when(ym_ok, F.lit(2))
    text = text.when(y_ok, t)
    prec = prec.when(y_ok, F.lit(3))
    return text, prec.cast("int")


_DMS = r"^\s*([0-9]+(?:\.[0-9]+)?)\s*°\s*([0-9]+(?:\.[0-9]+)?)\s*'\s*([0-9]+(?:\.[0-9]+)?)\s*\"\s*([NSEWnsew])\s*$"
_DDM = r"^\s*([0-9]+(?:\.[0-9]+)?)\s*°\s*([0-9]+(?:\.[0-9]+)?)\s*'\s*([NSEWnsew])\s*$"


def parse_coordinate(c) -> tuple[Column, Column, Column]:
    """(decimal degrees, format code, bad) of a verbatim coordinate.

    Decimal text is read as is (code 0); degrees-minutes-seconds give code 1 and degrees with
    decimal minutes code 2, negative for S and W, rounded half to even to 7 places.
    """
    t = col_(c)
    dec = _try_double(t)
    is_dms = t.rlike(_DMS)
    is_ddm = t.rlike(_DDM)

    def part(pattern, i):
        return F.regexp_extract(t, pattern, i).try_cast("double")

    def signed(value, hemi):
        return F.when(F.upper(hemi).isin("S", "W"), -value).otherwise(value)

    dms = signed(part(_DMS, 1) + part(_DMS, 2) / 60 + part(_DMS, 3) / 3600, F.regexp_extract(t, _DMS, 4))
    ddm = signed(part(_DDM, 1) + part(_DDM, 2) / 60, F.regexp_extract(t, _DDM, 3))
    value = (F.when(dec.isNotNull(), dec).when(is_dms, F.bround(dms, 7)).when(is_ddm, F.bround(ddm, 7)))
    unit = F.when(dec.isNotNull(), F.lit(0)).when(is_dms, F.lit(1)).when(is_ddm, F.lit(2)).otherwise(F.lit(0))
    bad = t.isNotNull() & value.isNull()
    return value, unit.cast("int"), bad


def parse_number(c) -> tuple[Column, Column]:
    """(value, bad): the text read as a number, sign and decimals kept."""
    v = _try_double(c)
    return v, col_(c).isNotNull() & v.isNull()


def roman_to_decimal(c) -> Column:
    """Replace every maximal run of the capitals I, V, X, L, C, D, M by its value in digits.

    Each symbol adds its value, or subtracts it when a larger symbol follows ('XI' 11, 'IV' 4).
    """
    s = col_(c)
    parts = F.split(s, "[IVXLCDM]+", -1)
    runs = F.regexp_extract_all(s, F.lit("([IVXLCDM]+)"), 1)

    def symbol(ch):
        return (F.when(ch == "I", 1).when(ch == "V", 5).when(ch == "X", 10).when(ch == "L", 50)
                .when(ch == "C", 100).when(ch == "D", 500).otherwise(1000))

    def value(run):
        chars = F.split(run, "")
        vals = F.transform(chars, symbol)
        signed = F.transform(vals, lambda v, i: F.when(
            (i + 1 < F.size(vals)) & (v < F.get(vals, i + 1)), -v).otherwise(v))
        return F.aggregate(signed, F.lit(0), lambda acc, v: acc + v).cast("string")

    pieces = F.transform(parts, lambda p, i: F.concat(p, F.coalesce(value(F.get(runs, i)), F.lit(""))))
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(pieces, ""))


def collapse_double_apostrophes(c) -> Column:
    """Every pair of apostrophes not adjacent to a third becomes one."""
    return F.regexp_replace(col_(c), r"(?<!')''(?!')", "'")


_QUAL_RX = r"(?<=^|\s)(vel\s+aff\.|cf\.|aff\.|sec\.)(?=\s|$)"


def qualifier_of(c) -> Column:
    """The qualifier of a name: of those present as whole tokens, the one latest in QUALIFIERS."""
    s = col_(c)
    out = F.lit(None).cast("string")
    for q in QUALIFIERS:
        pattern = r"(?<=^|\s)" + r"\s+".join(p.replace(".", r"\.") for p in q.split(" ")) + r"(?=\s|$)"
        out = F.when(s.rlike(pattern), F.lit(q)).otherwise(out)
    return out


def strip_qualifiers(c) -> Column:
    """The name with every qualifier token sequence removed, other tokens joined by one space."""
    s = col_(c)
    removed = F.regexp_replace(s, _QUAL_RX, " ")
    return F.array_join(F.filter(F.split(strip_ws(removed), r"\s+"), lambda t: t != ""), " ")


def tokens(c) -> Column:
    """White-space separated tokens of a text; empty for null or blank."""
    s = strip_ws(col_(c))
    return F.filter(F.split(F.coalesce(s, F.lit("")), r"\s+"), lambda t: t != "")


def join_nonnull(*cols) -> Column:
    """Non-null parts joined with one space; null when every part is null."""
    j = F.concat_ws(" ", *[col_(c) for c in cols])
    return F.when(j != "", j)
