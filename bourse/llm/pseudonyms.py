"""Pseudonyms that keep the format of personal numbers, dates and addresses.

A Feistel network with a secret key permutes each validated value within the
values of its format: a card number becomes another card number with a right
check digit, a date another date. Equal values get equal pseudonyms in every
document, also if one is written with other separators, so records stay linked,
and different values never share one.

A value is cut into two halves, and in each round one half is shifted by a
keyed hash of the other. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
DAY_FIRST = r"\d{2}[./]\d{2}[./]\d{4}"
YEAR_FIRST = r"\d{4}-\d{2}-\d{2}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IP_ADDRESS = rf"{OCTET}(?:\.{OCTET}){{3}}"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
SOCIAL_SECURITY = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"
CARD = r"\d(?:[ -]?\d){12,18}"
PERSONAL = rf"(?<![\w.+-])(?:{'|'.join([EMAIL, YEAR_FIRST, DAY_FIRST, SOCIAL_SECURITY, PHONE, IP_ADDRESS, CARD])})(?!\w)"
SEPARATORS = " .()-"

FIRST_DAY = "1900-01-01"
DAYS_ROOT = 270  # dates from FIRST_DAY to 2099-08-04: 270 times 270 days


def _keyed_hash(key: str, tweak: str, turn: Column, half: Column) -> Column:
    """64 hex digits. ``tweak`` keeps the permutations of different formats apart."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), turn.cast("string"), half.cast("string")), 256)


def _feistel(left: Column, right: Column, shift, key: str, tweak: str) -> Column:
    """Struct of both halves after ``ROUNDS`` rounds; ``shift(half, hash)`` must be reversible for a given hash."""

    def turn(halves: Column, number: Column) -> Column:
        first, second = halves["left"], halves["right"]
        even = number % 2 == 0
        return F.struct(
            F.when(even, shift(first, _keyed_hash(key, tweak, number, second))).otherwise(first).alias("left"),
            F.when(even, second).otherwise(shift(second, _keyed_hash(key, tweak, number, first))).alias("right"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.alias("left"), right.alias("right")), turn)


def _number(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("long")


def permute_number(value: Column, root: int, key: str, tweak: str) -> Column:
    """A permutation of the whole numbers from 0 to ``root`` squared, exclusive."""
    shift = lambda half, hashed: (half + _number(F.substring(hashed, 1, 15))) % root
    value = value.cast("long")
    halves = _feistel(F.floor(value / root), value % root, shift, key, tweak)
    return F.transform(F.array(halves), lambda h: h["left"] * root + h["right"])[0]


def permute_characters(value: Column, key: str, tweak: str) -> Column:
    """A permutation of the texts with digits, lower-case and upper-case letters at the same places."""

    def shift(half: Column, hashed: Column) -> Column:
        def moved(char: Column, place: Column) -> Column:
            by = _number(F.substr(hashed, place % 32 * 2 + 1, F.lit(2)))
            within = lambda first, size: F.char((F.ascii(char) - ord(first) + by) % size + ord(first))
            return (
                F.when(char.between("0", "9"), within("0", 10))
                .when(char.between("a", "z"), within("a", 26))
                .when(char.between("A", "Z"), within("A", 26))
                .otherwise(char)
            )

        return F.array_join(F.transform(F.split(half, ""), moved), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = _feistel(F.substr(value, F.lit(1), middle), F.substr(value, middle + 1), shift, key, tweak)
    return F.transform(F.array(halves), lambda h: F.concat(h["left"], h["right"]))[0]


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits, every second one from the right doubled, starting with place ``doubled`` (0 is the last)."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == doubled, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _bare_digits(value: Column) -> Column:
    return F.translate(value, SEPARATORS, "")


def _in_notation(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, in order; the separators stay where they are."""

    def written(new: Column) -> Column:
        place = lambda at: F.length(_bare_digits(F.substr(value, F.lit(1), at + 1)))
        moved = lambda char, at: F.when(char.between("0", "9"), F.substr(new, place(at), F.lit(1))).otherwise(char)
        return F.array_join(F.transform(F.split(value, ""), moved), "")

    return F.transform(F.array(digits), written)[0]


def _pseudonym_card(value: Column, key: str) -> Column:
    """All digits but the last are permuted and the last is the check digit again; null for an invalid number."""
    digits = _bare_digits(value)
    body = permute_characters(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = lambda b: F.concat(b, ((10 - _luhn_sum(b, 0) % 10) % 10).cast("string"))
    return F.when(_luhn_sum(digits, 1) % 10 == 0, _in_notation(value, F.transform(F.array(body), check)[0]))


def _pseudonym_phone(value: Column, key: str) -> Column:
    """The country code stays."""
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substr(value, F.length(country) + 1)
    return F.concat(country, _in_notation(rest, permute_characters(_bare_digits(rest), key, "phone")))


def _pseudonym_date(value: Column, pattern: str, key: str) -> Column:
    """Another date in the same notation; null for an impossible date or one out of range."""
    days = F.date_diff(F.try_to_timestamp(value, F.lit(pattern)), F.lit(FIRST_DAY).cast("date"))
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(days, DAYS_ROOT, key, "date").cast("int"))
    return F.when(days.between(0, DAYS_ROOT**2 - 1), F.date_format(moved, pattern))


def _pseudonym_ip(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, octet: total * 256 + octet)
    moved = permute_number(number, 1 << 16, key, "ip")
    places = F.array(*[F.lit(256**k) for k in (3, 2, 1, 0)])
    return F.transform(F.array(moved), lambda m: F.array_join(F.transform(places, lambda p: F.floor(m / p) % 256), "."))[0]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``PERSONAL`` matches; the value itself if it isn't valid."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    name = F.substring_index(value, "@", 1)
    changed = (
        F.when(value.contains("@"), F.concat(permute_characters(name, key, "email"), F.substr(value, F.length(name) + 1)))
        .when(whole(YEAR_FIRST), _pseudonym_date(value, "yyyy-MM-dd", key))
        .when(whole(r"\d{2}\.\d{2}\.\d{4}"), _pseudonym_date(value, "dd.MM.yyyy", key))
        .when(whole(r"\d{2}/\d{2}/\d{4}"), _pseudonym_date(value, "dd/MM/yyyy", key))
        .when(whole(IP_ADDRESS), _pseudonym_ip(value, key))
        .when(whole(f"{PHONE}|{SOCIAL_SECURITY}"), _pseudonym_phone(value, key))
        .otherwise(_pseudonym_card(value, key))
    )
    return F.coalesce(changed, value)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_pseudonyms") -> DataFrame:
    """``docs`` with pseudonyms for the personal values in ``text_col`` and a column of how many were found.

    Covers e-mail addresses (the name part), phone and social security numbers,
    card numbers with a right check digit, IPv4 addresses and dates. What looks
    like one but isn't valid stays as it is and isn't counted. A null text stays
    null with a count of 0. Repeated rows get the same text, and a column named
    ``count_col`` is replaced. Keep ``key`` secret: whoever has it can undo the
    pseudonyms.
    """
    text, found = F.col(text_col), "_personal_values"
    changed = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), 0), lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    between = F.split(text, PERSONAL)
    joined = F.array_join(F.zip_with(between, F.col(found), lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit("")))), "")
    with_found = docs.withColumn(found, changed)
    count = F.size(F.filter(found, lambda v: v["old"] != v["new"]))
    return with_found.withColumns(
        {count_col: F.coalesce(F.when(text.isNotNull(), count), F.lit(0)), text_col: F.when(F.size(found) > 0, joined).otherwise(text)}
    ).drop(found)
