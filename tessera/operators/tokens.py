"""Splitting drawn-number text into tokens.

A result is text such as ``'04 15 23 37 41 58'`` or ``'01 13 24 - 11'``. Tokens are the
pieces between single spaces, compared as stored text (``'07'`` and ``'7'`` differ). Empty
pieces (from double or trailing spaces) and stop tokens are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens dropped after trimming spaces: the single digits 1 to 6 that suffix some games,
# and the '-' that separates the main numbers from the suffix.
STOP_TOKENS = ("1", "2", "3", "4", "5", "6", "-")


def kept_tokens(text: Column, stop: tuple[str, ...] = STOP_TOKENS) -> Column:
    """Array of the counted tokens of one result text (NULL text gives NULL)."""
    parts = F.split(text, " ", -1)
    stop_array = F.array(*[F.lit(s) for s in stop])
    return F.filter(parts, lambda t: (t != F.lit("")) & ~F.array_contains(stop_array, F.trim(t)))


def explode_tokens(df: DataFrame, text_col: str, out_col: str = "RESULTADO",
                   stop: tuple[str, ...] = STOP_TOKENS) -> DataFrame:
    """One row per counted token, the other columns repeated (a lateral split-to-table)."""
    return df.select(*[c for c in df.columns if c != text_col],
                     F.explode(kept_tokens(F.col(text_col), stop)).alias(out_col))


def token_pairs(text: Column, stop: tuple[str, ...] = STOP_TOKENS) -> Column:
    """Array of structs (a, b) for every unordered pair of distinct tokens of one result,
    with ``a < b`` in binary string order. The pairs of a row are bounded by the row's own
    token count, not by the data."""
    toks = F.array_sort(F.array_distinct(kept_tokens(text, stop)))
    n = F.size(toks)
    return F.when(
        n >= 2,
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), n - 1),
                lambda i: F.transform(
                    F.sequence(i + 1, n),
                    lambda j: F.struct(F.element_at(toks, i).alias("a"), F.element_at(toks, j).alias("b")),
                ),
            )
        ),
    )


def is_even_number(token: Column) -> Column:
    """All-ASCII-digit text with an even value (leading zeros allowed)."""
    return token.rlike("^[0-9]+$") & F.substring(token, -1, 1).isin("0", "2", "4", "6", "8")


def is_odd_number(token: Column) -> Column:
    return token.rlike("^[0-9]+$") & F.substring(token, -1, 1).isin("1", "3", "5", "7", "9")
