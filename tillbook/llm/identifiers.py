"""Regex patterns and validators for personal identifiers (PII).

Every pattern runs in linear time and constant stack space: repetitions don't backtrack, and a
match is only attempted at the start of a run of its leading characters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    exists,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)

from tillbook.functions.columns import any_of
from tillbook.functions.text import fully_matches

CARD_DIGIT_RANGE = (16, 19)
PHONE_DIGIT_RANGE = (8, 15)

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_HOST_LABEL = "[A-Za-z0-9-]++"
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"


@dataclass(frozen=True)
class IdentifierPattern:
    """A regex for finding leftmost non-overlapping matches, and a validator for each match."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_valid_card_number(match: Column) -> Column:
    """Check that the match has a valid number of digits for a card and passes the Luhn check."""

    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    reversed_digits = reverse(regexp_extract_all(match, lit("[0-9]"), 0))
    checksum = aggregate(
        transform(reversed_digits, luhn_value), lit(0), lambda acc, x: acc + x
    )
    return length(_extract_digits(match)).between(*CARD_DIGIT_RANGE) & (
        checksum % 10 == 0
    )


# Identifier types detected by rules alone. Their spans are listed in this order.
SEED_PATTERNS = {
    "email": IdentifierPattern(
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_HOST_LABEL}(?:\.{_HOST_LABEL})++",
        lambda match: lit(True),
    ),
    "ip": IdentifierPattern(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: fully_matches(match, rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
    ),
    "card": IdentifierPattern("[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    "phone": IdentifierPattern(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(*PHONE_DIGIT_RANGE),
    ),
}

MIN_CANDIDATE_LENGTH = 6

# Every identifier contains at least one of these characters.
REQUIRED_CHAR_PATTERN = "[0-9@]"

_CONNECTOR_CHARS = r"_@.+%/#\-"
_ALPHANUMERIC = r"\p{L}\p{N}"
_TOKEN_CHAR = f"[{_ALPHANUMERIC}{_CONNECTOR_CHARS}]"
_DIGIT_GROUPS = f"[+(]?[0-9][0-9 ().-]*[0-9](?![{_CONNECTOR_CHARS}]*+[{_ALPHANUMERIC}])"
_CODE_TOKEN = (
    f"(?={_TOKEN_CHAR}*?{REQUIRED_CHAR_PATTERN}){_TOKEN_CHAR}*[{_ALPHANUMERIC}]"
)

# Potential identifiers: groups of digits, or a token containing a digit or an at sign.
CANDIDATE_PATTERN = IdentifierPattern(
    f"(?<!{_TOKEN_CHAR})(?:{_DIGIT_GROUPS}|{_CODE_TOKEN})",
    lambda match: length(match) >= MIN_CANDIDATE_LENGTH,
)


def extract_matches(text: Column, identifier: IdentifierPattern) -> Column:
    return regexp_extract_all(text, lit(identifier.pattern), 0)


def contains_seed(text: Column) -> Column:
    """Check whether the text contains a valid match for any of the `SEED_PATTERNS`."""
    return any_of(
        exists(extract_matches(text, seed), seed.is_valid)
        for seed in SEED_PATTERNS.values()
    )


def fails_only_checksum(candidate: Column) -> Column:
    """Check whether the candidate has a card format but fails the Luhn check, e.g. from a typo."""
    has_card_format = fully_matches(candidate, SEED_PATTERNS["card"].pattern)
    return (
        has_card_format
        & length(_extract_digits(candidate)).between(*CARD_DIGIT_RANGE)
        & ~_is_valid_card_number(candidate)
    )


def token_shape(candidate: Column) -> Column:
    """Replace each digit with `9`, each uppercase run with `A` and other letter runs with `a`."""
    shape = regexp_replace(candidate, r"[\p{L}&&\P{Lu}]+", "a")
    return regexp_replace(regexp_replace(shape, r"\p{Lu}+", "A"), r"\p{N}", "9")
