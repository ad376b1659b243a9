"""Text cleaning expressions: case rules, punctuation, sentinels, recoding, hashing.

Everything is a built-in Spark expression, so cleaning stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that means "no value" in delivered files.
NULL_TOKENS = ("\\N", "")


def null_if_token(col: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the value is one of ``tokens``; otherwise the value."""
    return F.when(~col.isin(list(tokens)), col)


def title_case_expr(col: Column) -> Column:
    """Capitalise every letter that starts the text or follows a non-letter.

    The text is split into runs of letters and runs of other characters; each
    letter run is capitalised with ``initcap`` (first letter upper, rest
    lower), so hyphenated and apostrophised words are handled too.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def strip_chars(col: Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(col, chars, "")


@cache
def _accented_letters() -> tuple[str, str]:
    """Letters that decompose into one letter and marks, and those letters."""
    pairs = []
    for letter in map(chr, range(0xC0, 0xD800)):
        parts = [c for c in unicodedata.normalize("NFD", letter) if not unicodedata.category(c).startswith("M")]
        if len(parts) == 1 and parts[0] != letter:
            pairs.append((letter, parts[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def without_accents(col: Column) -> Column:
    """Text without the combining marks that its letters carry, whether composed or not."""
    return F.regexp_replace(F.translate(col, *_accented_letters()), r"\p{M}", "")


def recode_expr(col: Column, mapping: Mapping) -> Column:
    """Map codes to labels with a literal map; an unknown code gives NULL."""
    lookup = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    return F.try_element_at(lookup, col)


def recode(df: DataFrame, col: str, mapping: Mapping, out: str | None = None) -> DataFrame:
    """Add (or replace) a column of labels for the codes in ``col``."""
    return df.withColumn(out or col, recode_expr(F.col(col), mapping))


def clean_counts_expr(col: Column) -> Column:
    """``'10,000+'`` → 10000; text that still does not parse gives NULL."""
    return F.translate(col, ",+", "").try_cast("bigint")


def clean_prices_expr(col: Column) -> Column:
    """Drop one leading ``$`` and read the rest as decimal(18,2); bad text gives NULL."""
    return F.regexp_replace(col, r"^\$", "").try_cast("decimal(18,2)")


def band_expr(col: Column, edges: Sequence[float], labels: Sequence[str], closed: str = "left") -> Column:
    """Label numeric ranges.

    ``labels`` has one more entry than ``edges``.  With ``closed='left'`` a
    value equal to an edge belongs to the upper band; with ``'right'`` to the
    lower band.
    """
    expr = None
    for edge, label in zip(edges, labels):
        cond = col < F.lit(edge) if closed == "left" else col <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_values(
    df: DataFrame,
    col: str,
    edges: Sequence[float],
    labels: Sequence[str],
    out: str,
    closed: str = "left",
    null_label: str | None = None,
) -> DataFrame:
    """Add a band label; a NULL value gets ``null_label``."""
    expr = band_expr(F.col(col), edges, labels, closed)
    expr = F.when(F.col(col).isNull(), F.lit(null_label)).otherwise(expr)
    return df.withColumn(out, expr)
