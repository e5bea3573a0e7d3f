"""Text expressions: names, phones, symbol counts and contact-format rules.

All of these are native Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty text and text made only of spaces."""
    return F.coalesce(F.trim(_col(c)) == F.lit(""), F.lit(True))


def first_name(c: Column | str, literal: bool = False) -> Column:
    """Greeting name: the first word of a person's name, capitalised.

    The name is trimmed of spaces, cut before its first space, and its first character is
    upper-cased and the rest lower-cased (Unicode rules). NULL, empty and all-space names
    give ``''``.

    ``literal=True`` takes the initial from the *untrimmed* name and the rest from the trimmed
    one, so ``' ana lima'`` gives ``' na'``; the contest audience list keeps that form so its
    greetings stay identical to the lists already sent.
    """
    raw = _col(c)
    trimmed = F.trim(raw)
    space = F.locate(" ", trimmed)
    word_len = F.when(space > 0, space - 1).otherwise(F.length(trimmed))
    initial_source = raw if literal else trimmed
    initial = F.upper(F.substring(initial_source, 1, 1))
    rest = F.lower(F.substring(trimmed, F.lit(2), word_len - 1))
    return F.when(is_blank(raw), F.lit("")).otherwise(F.concat(initial, rest))


def ascii_digits(c: Column | str) -> Column:
    """Keeps only the characters 0-9."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def normalize_phone(c: Column | str, country: str = "55") -> Column:
    """Mobile number in international digits-only form, or NULL.

    Non-digits are removed first. The length is tested before the prefix, because a local
    number can itself start with the country code: 10 or 11 digits get the country code in
    front, 12 or 13 digits that already start with it are kept, anything else is NULL.
    """
    digits = ascii_digits(c)
    n = F.length(digits)
    return (
        F.when(n.isin(10, 11), F.concat(F.lit(country), digits))
        .when(n.isin(12, 13) & digits.startswith(country), digits)
        .otherwise(F.lit(None).cast("string"))
    )


def count_symbol(c: Column | str, symbol: str) -> Column:
    """Occurrences of one character in a text."""
    col = _col(c)
    return F.length(col) - F.length(F.replace(col, F.lit(symbol), F.lit("")))


# Contact-format rules. They follow the semantics of Python's ``re.match`` over ``str``:
# ``\d`` is any Unicode decimal digit, ``\s`` any character Python treats as whitespace,
# and a final ``$`` also matches before one trailing line feed. Spark's ``rlike`` searches,
# so each pattern is anchored explicitly.
UNICODE_DIGIT = r"\p{Nd}"
PYTHON_WHITESPACE = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"

# Taxpayer id: ddd.ddd.ddd-dd at the start; anything may follow, check digits not verified.
CPF_PATTERN = rf"^{UNICODE_DIGIT}{{3}}\.{UNICODE_DIGIT}{{3}}\.{UNICODE_DIGIT}{{3}}-{UNICODE_DIGIT}{{2}}"
# E-mail: ASCII local part, '@', domain, '.', a suffix of two or more ASCII letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\z"
# Phone: (dd), one whitespace, four or five digits, '-', four digits.
PHONE_PATTERN = (
    rf"^\({UNICODE_DIGIT}{{2}}\){PYTHON_WHITESPACE}{UNICODE_DIGIT}{{4,5}}-{UNICODE_DIGIT}{{4}}\n?\z"
)


def matches(c: Column | str, pattern: str) -> Column:
    """Regex match that is false, not NULL, for a NULL input."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def is_cpf(c: Column | str) -> Column:
    return matches(c, CPF_PATTERN)


def is_email(c: Column | str) -> Column:
    return matches(c, EMAIL_PATTERN)


def is_phone(c: Column | str) -> Column:
    return matches(c, PHONE_PATTERN)
