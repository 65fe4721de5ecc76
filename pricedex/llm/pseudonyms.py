"""Format-preserving pseudonyms for personal numbers and dates, in SQL functions only.

A number that passes its kind's check is replaced by another valid one of the same format. The replacement is
a keyed permutation: a Feistel network splits the digits into two halves and adds to each half, in turn, a keyed
hash of the other. So the same number gets the same pseudonym in every document, two numbers never share one,
and who has the key can turn it back.

| kind | check | what is permuted |
|---|---|---|
| card | 13 to 19 digits in one piece or in the groups of a card, Luhn sum | all digits but the last, which is made to fit the sum |
| phone | + or 00 and a country code, or a national form: (415) 555-2671, 415-555-2671, 030 12345678, 01 23 45 67 89 | the digits after the country code or leading 0 |
| ip | four numbers up to 255 | the 32 bits |
| ssn | 3-2-4 digits, no group of zeros | the nine digits |
| date | a real day, 1901 to 2100 (2000-01-31 or 31.01.2000, 31/01/2000, else 01/31/2000) | the day within its century |
| email | local part, @, domain | the whole address: it has no number to permute, so it becomes a keyed hash |

National phones in one piece look like any other number and stay. Where the length of a country's phones varies,
a number that follows one after a single space may be replaced as a part of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6

_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
_DATE = r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9/-])"
_SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_GROUPS = r"[0-9]{4}(?:[ -][0-9]{4}){3}"
#: Cards as they are printed: in one piece, 4-4-4-4, 4-6-5, 4-6-4 and 4-4-5.
_CARD = rf"(?:[0-9]{{13,19}}|{_GROUPS}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}}|[0-9]{{4}}[ -][0-9]{{4}}[ -][0-9]{{5}})(?![0-9])"
#: 19 digits in groups look like 16 digits and a number of three, so they count only if those 16 aren't a card.
_LONG_CARD = rf"{_GROUPS}[ -][0-9]{{3}}(?![0-9])"

_COUNTRY = r"(?>1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
#: What stays of a phone: country code or trunk prefix.
_LEAD = rf"(?:\+{_COUNTRY}|00{_COUNTRY}(?=[ .-]))(?:[ .-]?\(0\))?"
#: One more digit of a phone. After a gap come two digits at least, and no date, address or card.
_DIGIT = rf"(?:\)?(?:(?:[ .-]| ?/ ?)\(?(?=[0-9]{{2}})(?!{_IP}|{_DATE}|{_SSN}|{_CARD}))?[0-9])"
#: Countries whose numbers all have the same length, so that a number after the phone isn't taken for a part of it.
_LENGTHS = {8: "45|47|65", 9: "27|31|33|34|41|48|61|351|420", 10: "7|30|44|52|91"}
_PHONE = "(?:" + "|".join((
    r"(?<![0-9])\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
    *[rf"(?<![0-9])(?=(?:\+|00)(?:{codes})){_LEAD}[ .-]?\(?[0-9]{_DIGIT}{{{n - 1}}}(?![0-9])" for n, codes in _LENGTHS.items()],
    rf"(?<![0-9]){_LEAD}[ .-]?\(?[0-9]{_DIGIT}{{5,11}}",
    r"(?<![0-9]|[0-9][./-])(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![./-][0-9])",
    r"(?<![0-9]|[0-9][./-])(?:1 )?[2-9][0-9]{2} [2-9][0-9]{2}[ -][0-9]{4}(?![./-][0-9])",
    r"(?<![0-9]|[0-9][./-])0[1-9](?:[ .-][0-9]{2}){4}(?![./-][0-9])",
    r"(?<![0-9]|[0-9][./-])(?:\(0[1-9][0-9]{1,3}\) ?|0[1-9][0-9]{1,3}(?:[ -]| ?/ ?))(?:[0-9]{6,8}|[0-9]{3,4}[ -][0-9]{3,4})(?![./-][0-9])",
)) + ")(?![0-9])"
#: Everything that may be personal but cards; which kind it is, is decided find by find.
PATTERN = "|".join((_EMAIL, _PHONE, _IP, _DATE, _SSN))


def _mac(key: str, label: str, round_: int, *values: Column) -> Column:
    """A keyed number from 0 to 2**52."""
    text = F.concat_ws("|", F.lit(f"{key}|{label}|{round_}"), *[v.cast("string") for v in values], F.lit(key))
    return F.conv(F.substring(F.sha2(text, 256), 1, 13), 16, 10).cast("long")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def feistel(high: Column, low: Column, high_size: Column, low_size: Column, key: str, label: str) -> Column:
    """Permute the pairs (a from 0 to high_size - 1, b from 0 to low_size - 1) by alternate keyed additions."""
    def add(round_: int) -> Callable[[Column], Column]:
        if round_ % 2:
            return lambda p: F.struct(p.a.alias("a"), ((p.b + _mac(key, label, round_, p.a)) % low_size).alias("b"))
        return lambda p: F.struct(((p.a + _mac(key, label, round_, p.b)) % high_size).alias("a"), p.b.alias("b"))

    pair = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"))
    for i in range(ROUNDS):
        pair = _let(pair, add(i))
    return pair


def _power(digits: Column) -> Column:
    return F.pow(F.lit(10.0), digits).cast("long")


def _permuted(digits: Column, key: str, label: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half), _power(half), _power(n - half), key, label)
    return _let(pair, lambda p: F.concat(F.lpad(p.a.cast("string"), half, F.lit("0")), F.lpad(p.b.cast("string"), n - half, F.lit("0"))))


def _digit_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; from the right, every second digit counts double, starting with the last (1) or the one before it (0)."""
    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + F.element_at(
        F.when((F.length(digits) - i) % 2 == 1 - doubled, F.array(*[F.lit(v) for v in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]))
        .otherwise(F.array(*[F.lit(v) for v in range(10)])), F.substring(digits, i, F.lit(1)).cast("int") + 1))


def _refill(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced, one by one, by ``digits``."""
    places = F.sequence(F.lit(1), F.length(found))
    filled = F.aggregate(places, F.struct(F.lit("").alias("out"), F.lit(1).alias("next")), lambda s, i: F.struct(
        F.concat(s.out, F.when(F.substring(found, i, F.lit(1)).between("0", "9"), F.substring(digits, s.next, F.lit(1)))
                 .otherwise(F.substring(found, i, F.lit(1)))).alias("out"),
        (s.next + F.when(F.substring(found, i, F.lit(1)).between("0", "9"), 1).otherwise(0)).alias("next")))
    return filled.out


def _day(found: Column) -> Column:
    """The date that a find names; null if there is no such day from 1901 to 2100."""
    year, first, second = F.substring(found, 7, 4), F.substring(found, 1, 2), F.substring(found, 4, 2)
    iso = F.when(F.substring(found, 5, 1) == "-", found).when(_month_first(found), F.concat_ws("-", year, first, second)).otherwise(
        F.concat_ws("-", year, second, first))
    return _let(iso.try_cast("date"), lambda d: F.when(F.year(d).between(1901, 2100), d))


def _month_first(found: Column) -> Column:
    """Whether a date with slashes can only be read as month/day."""
    return (F.substring(found, 3, 1) == "/") & (F.substring(found, 4, 2) > "12")


def _date(found: Column, key: str) -> Column:
    """Another day of the same century (1901-2000 has 75 x 487 days, 2001-2100 has 92 x 397)."""
    def move(day: Column) -> Column:
        old = F.year(day) < 2001
        base = F.when(old, F.lit("1901-01-01").cast("date")).otherwise(F.lit("2001-01-01").cast("date"))
        wide, narrow = F.when(old, 75).otherwise(92), F.when(old, 487).otherwise(397)
        index = F.datediff(day, base)
        pair = feistel(F.floor(index / narrow), index % narrow, wide, narrow, key, "date")
        return _let(pair, lambda p: F.date_add(base, (p.a * narrow + p.b).cast("int")))

    def move_late(day: Column) -> Column:
        """Move on until the day is past the 12th, so that the result too can only be read as month/day."""
        return F.aggregate(F.sequence(F.lit(1), F.lit(99)), day, lambda d, i: F.when((i > 1) & (F.dayofmonth(d) > 12), d).otherwise(move(d)))

    new = F.when(_month_first(found), _let(_day(found), move_late)).otherwise(_let(_day(found), move))
    return _let(new, lambda new: F.when(F.substring(found, 5, 1) == "-", F.date_format(new, "yyyy-MM-dd"))
                .when(F.substring(found, 3, 1) == ".", F.date_format(new, "dd.MM.yyyy"))
                .when(_month_first(found), F.date_format(new, "MM/dd/yyyy")).otherwise(F.date_format(new, "dd/MM/yyyy")))


def kind_of(found: Column) -> Column:
    """The kind of a find that passes its check, else null."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    octets = F.forall(F.split(found, r"\."), lambda x: x.cast("int") <= 255)
    return (F.when(found.contains("@"), "email")
            .when(found.rlike(f"^{_PHONE}$"), "phone")
            .when(found.rlike(f"^{_IP}$"), F.when(octets, "ip"))
            .when(found.rlike(f"^{_DATE}$"), F.when(_day(found).isNotNull(), "date"))
            .when(found.rlike(f"^{_SSN}$"), F.when(~found.rlike("^000|-00-|0000$"), "ssn"))
            .when(_digit_sum(digits, 0) % 10 == 0, "card"))


def pseudonym(found: Column, kind: Column, key: str) -> Column:
    """What replaces a find of the given kind; finds without a kind stay."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    card = _let(_permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card"),
                lambda body: F.concat(body, ((10 - _digit_sum(body, 1) % 10) % 10).cast("string")))
    phone = _let(F.regexp_extract(found, rf"^(?:{_LEAD}|1[ .-]|\(?0(?=[1-9])|)", 0), lambda lead: _let(
        F.substring(found, F.length(lead) + 1, F.length(found)),
        lambda rest: F.concat(lead, _refill(rest, _permuted(F.regexp_replace(rest, "[^0-9]", ""), key, "phone")))))
    octet = F.split(found, r"\.")
    pair = lambda i: octet[i].cast("int") * 256 + octet[i + 1].cast("int")
    address = _let(feistel(pair(0), pair(2), F.lit(65536), F.lit(65536), key, "ip"), lambda p: F.concat_ws(
        ".", *[x.cast("long").cast("string") for half in (p.a, p.b) for x in (F.floor(half / 256), half % 256)]))
    mail = F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(key), F.lower(found), F.lit(key)), 256), 1, 16), F.lit("@example.com"))
    return (F.when(kind == "email", mail)
            .when(kind == "phone", phone)
            .when(kind == "ip", address)
            .when(kind == "date", _date(found, key))
            .when(kind == "ssn", _refill(found, _permuted(digits, key, "ssn")))
            .when(kind == "card", _refill(found, card))
            .otherwise(found))


def _pattern(text: Column) -> Column:
    """``PATTERN`` and the valid cards of ``text``. Every place where a card may start is tried, so numbers before
    and after a card don't hide it."""
    tried = F.concat(*[F.regexp_extract_all(text, F.lit(f"(?<![0-9])(?=({shape}))"), F.lit(1)) for shape in (_CARD, _LONG_CARD)])
    valid = F.filter(F.array_distinct(tried), lambda c: _digit_sum(F.regexp_replace(c, "[^0-9]", ""), 0) % 10 == 0)
    return _let(valid, lambda cards: F.when(F.size(cards) > 0, F.concat(
        F.lit(f"{PATTERN}|(?<![0-9])(?:"), F.array_join(cards, "|"), F.lit(")(?![0-9])"))).otherwise(F.lit(PATTERN)))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every valid personal number, date and address in ``text_col`` replaced, and per row
    ``replaced``: an array of the kinds found, in order. Null texts stay null with an empty array.

    An existing column ``replaced`` is overwritten. ``key`` must stay secret, and the same across runs whose pseudonyms
    are to agree. It is part of the query plan: set ``spark.sql.redaction.string.regex`` to a pattern that matches it,
    and plans and event logs show asterisks in its place.
    """
    text = F.col(text_col)

    def replace(pattern: Column) -> Column:
        finds = F.transform(F.regexp_extract_all(text, F.concat(F.lit("("), pattern, F.lit(")")), F.lit(1)), lambda f: F.struct(f.alias("old"), kind_of(f).alias("kind")))
        new = F.transform(finds, lambda f: F.struct(pseudonym(f.old, f.kind, key).alias("new"), f.kind.alias("kind")))
        return _let(new, lambda n: F.struct(
            F.concat_ws("", F.flatten(F.zip_with(F.split(text, pattern, -1), n, lambda gap, f: F.array(gap, F.coalesce(f.new, F.lit("")))))).alias("text"),
            F.filter(F.transform(n, lambda f: f.kind), lambda k: k.isNotNull()).alias("kinds")))

    # Every kind has a digit or an @, which most texts lack and a short pattern tells fast.
    made = F.when(text.rlike("[0-9@]"), F.when(text.rlike(f"{PATTERN}|(?<![0-9]){_CARD}|(?<![0-9]){_LONG_CARD}"), _let(_pattern(text), replace)))
    rows = docs.withColumn("replaced", made)
    return (rows.withColumn(text_col, F.coalesce(F.col("replaced.text"), F.col(text_col)))
            .withColumn("replaced", F.coalesce(F.col("replaced.kinds"), F.array().cast("array<string>"))))
