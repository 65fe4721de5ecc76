"""Column expressions shared by every job: text matching, parsing, rounding and classification.

All of them are built-in Spark expressions, so they run inside whole-stage codegen and never
leave the JVM. Arithmetic on index values is done on exact integers (hundredths) rather than on
Spark's decimal division, whose intermediate rounding can move a result that lies just beside a
rounding tie by 0.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one series the warehouse loads: the index rebased to December 2023.
CHOSEN_LABEL = "Consumer Price Index (Base Month December 2023 = 100)"

# The publisher's own % change series by their distance in months.
CHANGE_LABELS = {1: "Consumer Price Index, change over 1 month (%)", 12: "Consumer Price Index, change over 12 months (%)"}

# Alert threshold on the year-over-year change, in percent.
ALERT_THRESHOLD = 5.0

# Largest value a decimal(10,2) index can hold, and the bound of a decimal(6,2) change.
MAX_INDEX = 99999999.99
MAX_CHANGE_HUNDREDTHS = 999999
INDEX_TYPE_NAME, CHANGE_TYPE_NAME = "decimal(10,2)", "decimal(6,2)"

# A plain unsigned decimal number: digits, optionally a point and more digits, up to the very end
# (`$` would also match before a final newline).
NUMERIC_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

# A month text: four-digit year, white space, a month word.
MONTH_PATTERN = r"^\s*([0-9]{4})\s+([A-Za-z]+)\s*$"

# English month names and their three-letter abbreviations, lower case, with month numbers.
MONTH_WORDS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

# Category domain of the group dimension.
GROUP_CATEGORIES = [
    "Food", "Housing", "Transport", "Clothing", "Health", "Education", "Recreation",
    "Communications", "Restaurants", "Miscellaneous", "Alcohol_Tobacco", "Furnishings", "Other",
]

# Inflation levels by stored year-over-year change.
NO_DATA, DEFLATION, LOW, MODERATE, HIGH = "No Data", "Deflation", "Low", "Moderate", "High"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: str | Column) -> Column:
    """The text under a case- and accent-insensitive collation; spaces still count."""
    return F.collate(_col(c), "UNICODE_CI_AI")


def same_text_ci_ai(c: str | Column, value: str) -> Column:
    """True when the text equals ``value`` ignoring case and accents; NULL text never matches."""
    return F.coalesce(folded(c) == F.lit(value), F.lit(False))


def is_chosen_series(c: str | Column = "statistic_label", label: str = CHOSEN_LABEL) -> Column:
    return same_text_ci_ai(c, label)


def is_numeric_text(c: str | Column = "value_text") -> Column:
    """True for a plain unsigned decimal number, False for anything else including NULL."""
    return F.coalesce(_col(c).rlike(NUMERIC_PATTERN), F.lit(False))


def _month_map() -> Column:
    return F.create_map(*[x for k, v in MONTH_WORDS.items() for x in (F.lit(k), F.lit(v))])


def parse_month(c: str | Column = "month_year_text") -> Column:
    """First day of the month named by ``yyyy Month`` / ``yyyy Mon`` text (any case), else NULL.

    One pattern serves as both test and extractor (an empty month word means no match), and the
    date is assembled from integers, so no text is formatted or re-parsed per row.
    """
    text = _col(c)
    word = F.lower(F.regexp_extract(text, MONTH_PATTERN, 2))
    month = F.try_element_at(_month_map(), word)
    year = F.regexp_extract(text, MONTH_PATTERN, 1)
    return F.when(month.isNotNull(), F.make_date(year.cast("int"), month, F.lit(1)))


def month_index(d: str | Column) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly one."""
    d = _col(d)
    return F.year(d).cast("long") * 12 + F.month(d).cast("long") - 1


def calendar_columns(d: str | Column = "full_date") -> dict[str, Column]:
    """Calendar fields of a month as the month dimension stores them."""
    d = _col(d)
    return {
        "month_num": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "is_year_start": F.month(d) == 1,
    }


def quarter_label(d: str | Column = "full_date") -> Column:
    """``2022-Q3`` style label; NULL for a NULL date."""
    d = _col(d)
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-Q"), F.quarter(d).cast("string"))


def index_from_text(c: str | Column = "value_text") -> tuple[Column, Column]:
    """(index_value, overflow) for a numeric text, rounded half away from zero to 2 places.

    Rounding at the second place only depends on the third fraction digit, so the text is cut
    to three fraction digits before the exact decimal cast; integer parts too long for an index
    are flagged as overflow without being cast. The text is split on its point with plain string
    functions; it is expected to be a validated unsigned decimal (see :func:`is_numeric_text`).
    """
    text = _col(c)
    has_point = F.instr(text, ".") > 0
    whole = F.substring_index(text, ".", 1)
    frac = F.when(has_point, F.substring_index(text, ".", -1)).otherwise(F.lit(""))
    digits = F.length(F.ltrim(whole, F.lit("0")))
    cut = F.concat(whole, F.lit("."), F.substring(F.rpad(frac, 3, "0"), 1, 3))
    rounded = F.round(F.when(digits <= 9, cut).try_cast("decimal(38,3)"), 2)
    overflow = (digits > 9) | (rounded > F.lit(MAX_INDEX))
    value = F.when(~overflow, rounded.cast("decimal(10,2)"))
    return value, F.coalesce(overflow, F.lit(False))


def change_from_text(c: str | Column = "value_text") -> Column:
    """A plain decimal number with an optional minus sign, rounded half away from zero to 2 places; NULL if it is none or
    does not fit a change. Only the third fraction digit decides the rounding, so the text is cut after it."""
    text = _col(c)
    cut = F.regexp_extract(text, r"^(-?[0-9]+(?:\.[0-9]{1,3})?)[0-9]*\z", 1)
    short = F.regexp_replace(cut, r"^(-?)0+(?=[0-9])", "$1")
    rounded = F.round(F.when(F.length(short) <= 20, short).try_cast("decimal(38,3)"), 2)
    return F.when(F.abs(rounded) <= F.lit(MAX_CHANGE_HUNDREDTHS / 100), rounded.cast(CHANGE_TYPE_NAME))


def _hundredths(c: Column) -> Column:
    return (c * 100).cast("long")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative longs by positive longs."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def _round_ratio(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to an integer, exactly, for longs with den != 0."""
    sign = F.signum(num).cast("long") * F.signum(den).cast("long")
    return sign * _floor_div(F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)


def pct_change(cur: str | Column, prev: str | Column) -> Column:
    """(cur - prev) / prev x 100, rounded half away from zero to 2 places, as decimal(6,2).

    NULL when either side is NULL, prev is 0, or the result does not fit decimal(6,2).

    Both sides are decimal(10,2), so the quotient is kept to 13 decimal places, and its rounding
    there cannot cross a tie. With p the previous value in hundredths (at most 10^10), a quotient
    that is not itself a tie lies at least 1 / (200 p) >= 5e-13 from the nearest tie. Rounding at
    the 13th place moves it by at most 5e-14, so rounding to 2 places afterwards is exact. A value
    from a window should be computed into a column first: Spark evaluates a window expression once
    for every reference to it.
    """
    c = _col(cur).cast(INDEX_TYPE_NAME)
    p = _col(prev).cast(INDEX_TYPE_NAME)
    r = F.round(F.try_divide((c - p) * F.lit(100), p), 2)
    return F.when(F.abs(r) <= F.lit(MAX_CHANGE_HUNDREDTHS / 100), r.cast(CHANGE_TYPE_NAME))


def rebased(value: str | Column, base: str | Column) -> Column:
    """value / base x 100, rounded half away from zero to 2 places; NULL if base is 0 or the result is too large."""
    v, b = hundredths(value), hundredths(base)
    r = F.when(b != 0, _round_ratio(v * 10_000, b))
    return F.when(F.abs(r) <= F.lit(round(MAX_INDEX * 100)), (r / 100).cast(INDEX_TYPE_NAME))


def rounded_mean(c: str | Column, out_type: str) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half away from zero to 2 places."""
    s = F.sum(_hundredths(_col(c)))
    n = F.count(_col(c))
    return F.when(n > 0, (_round_ratio(s, n) / 100).cast(out_type))


def inflation_level(c: str | Column = "yoy_change") -> Column:
    """Inflation level of a year-over-year change taken at 2 decimal places."""
    y = _col(c).cast("decimal(6,2)")
    return (
        F.when(y.isNull(), F.lit(NO_DATA))
        .when(y < 0, F.lit(DEFLATION))
        .when(y <= 2, F.lit(LOW))
        .when(y <= 5, F.lit(MODERATE))
        .otherwise(F.lit(HIGH))
    )


def hundredths(c: str | Column) -> Column:
    """A decimal value as a whole number of hundredths (long)."""
    return _hundredths(_col(c))


def rounded_mean_from(total_hundredths: str | Column, n: str | Column, out_type: str) -> Column:
    """Mean from a sum of hundredths and a count, rounded half away from zero to 2 places.

    The window form of :func:`rounded_mean`: compute the sum and count over the window into
    columns first, then this, so that each window aggregate is evaluated once.
    """
    s, k = _col(total_hundredths), _col(n)
    return F.when(k > 0, (_round_ratio(s, k) / 100).cast(out_type))


def floor_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, rounded down (exact on microseconds)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("long")
