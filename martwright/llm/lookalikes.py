"""Column expressions that generate keyed surrogates preserving a value's type, script and format.

An entity's *identity* is the normalized form shared by all its spellings, such as the digits of a
phone number or a lowercased address. Surrogates are generated per identity and then formatted to
match each mention.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    split,
    str_to_map,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

from martwright.llm.corpus import matches, bind_once
from martwright.llm.entities import GIVEN_NAMES

_DIGITS = "0123456789"

# Maps character patterns to their replacement alphabets. The first matching pattern is used.
_ALPHABETS = {
    r"\p{N}": _DIGITS,
    "[aeiouà-æè-ïò-öù-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхч",
    "[αάεέηήιίοόυύωώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסרשת",
    r"\p{IsHan}": "山川木林田中大小天月水火金土石花",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}

# Affixes preserved for each entity kind, because they encode type, country or grammatical gender.
_PREFIX_PATTERNS = {"phone": r"^\d", "card": r"^\d", "iban": "^[a-z]{2}"}
_SUFFIX_PATTERNS = {
    "email": r"\.[^.]+$",
    "name": "(?<=...)(?:[ое]ва?|ина?|ая|ий|ος|ης|ου|[aoаα])$",
}

_SEPARATOR_INSENSITIVE_KINDS = ["phone", "card", "ssn", "iban"]
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def normalize_entity(value: Column, kind: Column) -> Column:
    """Return the normalized form that determines whether two mentions are the same entity."""
    return (
        when(kind == "secret", value)
        .when(
            kind.isin(_SEPARATOR_INSENSITIVE_KINDS),
            lower(regexp_replace(value, "[^A-Za-z0-9]", "")),
        )
        .otherwise(lower(value))
    )


def generate_surrogate(
    identity: Column, kind: Column, key: str, attempt: int
) -> Column:
    """Generate a candidate surrogate, lengthened after many attempts so an unused one always exists."""
    subkey = hmac.new(key.encode(), b"attempt %d" % attempt, hashlib.sha256).hexdigest()
    seed = sha2(concat_ws(":", lit(subkey), kind, identity), 256)
    pad_count = max(attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS, 0)

    def generate(seed: Column) -> Column:
        prefix = _extract_affix(identity, kind, _PREFIX_PATTERNS)
        suffix = _extract_affix(identity, kind, _SUFFIX_PATTERNS)
        body_length = length(identity) - length(prefix) - length(suffix)
        padding = repeat(when(kind == "name", "ba").otherwise("0"), pad_count)
        body = concat(substring(identity, length(prefix) + 1, body_length), padding)
        is_hex = (kind == "secret") & identity.rlike("^[0-9a-fA-F]+$")
        randomized = concat(
            prefix,
            bind_once(is_hex, lambda flag: _randomize_chars(body, seed, flag)),
            suffix,
        )
        return bind_once(
            randomized,
            lambda candidate: when(
                kind == "given_name", _build_given_name_map(key)[identity]
            )
            .when((kind == "ip") & lit(not pad_count), _generate_ipv4(identity, seed))
            .when(kind == "card", _with_luhn_check_digit(candidate))
            .when(kind == "iban", _with_iban_check_digits(candidate))
            .otherwise(candidate),
        )

    return bind_once(seed, generate)


def match_format(surrogate: Column, value: Column, kind: Column) -> Column:
    """Apply the original mention's separators and capitalization to its surrogate."""

    def insert_separators(separators: Column) -> Column:
        def build_segment(separator: Column, i: Column) -> Column:
            width = when(i < size(separators) - 1, 1).otherwise(length(surrogate))
            return concat(separator, substring(surrogate, i + 1, width))

        return upper(array_join(transform(separators, build_segment), ""))

    def restore_case(char: Column, i: Column) -> Column:
        return _match_case(substring(value, i + 1, 1), char)

    return (
        when(kind == "secret", surrogate)
        .when(
            kind.isin(_SEPARATOR_INSENSITIVE_KINDS),
            bind_once(split(value, "[A-Za-z0-9]"), insert_separators),
        )
        .otherwise(array_join(transform(_letters(surrogate), restore_case), ""))
    )


def _letters(text: Column) -> Column:
    return matches(text, "(?s).")


def _match_case(reference: Column, char: Column) -> Column:
    return when(reference != lower(reference), upper(char)).otherwise(char)


def _extract_affix(identity: Column, kind: Column, patterns: dict[str, str]) -> Column:
    affixes = (
        when(kind == name, regexp_extract(identity, p, 0))
        for name, p in patterns.items()
    )
    return coalesce(*affixes, lit(""))


def _seeded_randint(seed: Column, index: Column, upper_bound: Column | int) -> Column:
    """Return a pseudorandom integer in [0, upper_bound), determined by `seed` and `index`."""
    digest = sha2(concat(seed, index.cast("string")), 256)
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % upper_bound).cast(
        "int"
    )


def _randomize_chars(text: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each letter and digit with one of the same class, leaving other characters unchanged."""

    def replace_char(char: Column, i: Column) -> Column:
        alphabet = when(is_hex & char.rlike("[a-fA-F]"), "abcdef")
        for pattern, letters in _ALPHABETS.items():
            alphabet = alphabet.when(char.rlike(f"(?iu){pattern}"), letters)
        replacement = bind_once(
            alphabet.otherwise(char),
            lambda choices: substring(
                choices, _seeded_randint(seed, i, length(choices)) + 1, 1
            ),
        )
        return bind_once(replacement, lambda new_char: _match_case(char, new_char))

    return array_join(transform(_letters(text), replace_char), "")


def _generate_ipv4(address: Column, seed: Column) -> Column:
    """Generate an IPv4 address with the same number of digits per octet as `address`."""

    def replace_octet(octet: Column, i: Column) -> Column:
        range_index = length(octet) - 1
        range_start = lit([0, 10, 100])[range_index]
        range_size = lit([10, 90, 156])[range_index]
        return (range_start + _seeded_randint(seed, i, range_size)).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _with_luhn_check_digit(number: Column) -> Column:
    def luhn_value(digit: Column, i: Column) -> Column:
        return when(i % 2 == 0, translate(digit, _DIGITS, "0246813579")).otherwise(
            digit
        )

    payload = left(number, length(number) - 1)
    values = transform(_letters(reverse(payload)), luhn_value)
    checksum = aggregate(values, lit(0), lambda acc, digit: acc + digit.cast("int"))
    return concat(payload, pmod(-checksum, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (acc * when(value < 10, 10).otherwise(100) + value) % 97

    country = left(iban, lit(2))
    bban = substr(iban, lit(5))
    remainder = aggregate(
        _letters(concat(bban, country, lit("00"))), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), bban)


def _build_given_name_map(key: str) -> Column:
    """Build a one-to-one map from each known given name to another of the same script and gender."""
    entries = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        entries += [
            f"{a.lower()}:{b.lower()}"
            for a, b in zip(shuffled, shuffled[1:] + shuffled[:1])
        ]
    return str_to_map(lit(",".join(entries)))
