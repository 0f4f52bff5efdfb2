"""Text column expressions shared by the cleaning, panel and diagnosis jobs.

Readings, codes and names arrive as free text. These helpers turn them into
comparable values with built-in Spark expressions only, so every use stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000..U+0020, the set that Java's String.trim removes.
# Spark's trim() only strips spaces and leaves tabs; full-width space U+3000
# is deliberately kept.
EDGE_CONTROLS = "".join(map(chr, range(0x21)))

# An ASCII decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Full-width digits, 'NaN' and '12d' are not.
ASCII_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Finding summaries separate terms with an ASCII comma or a full-width comma.
FINDING_SEPARATORS = "[,，]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove leading and trailing U+0000..U+0020 characters."""
    return F.btrim(_col(c), F.lit(EDGE_CONTROLS))


def decimal_value(c: Column | str) -> Column:
    """The reading as a double when it is an ASCII decimal after stripping, else NULL.

    Comparisons against NULL are never true, so a non-number fails every
    threshold test, which is what the rule ladders expect.
    """
    stripped = strip_controls(c)
    return F.when(stripped.rlike(ASCII_DECIMAL), stripped.try_cast("double"))


def split_findings(c: Column | str) -> Column:
    """Split a finding summary at every ',' and '，', keeping empty tokens.

    NULL text gives NULL (so explode yields no row); '' gives one empty token.
    Tokens are neither trimmed nor de-duplicated.
    """
    return F.split(_col(c), FINDING_SEPARATORS, -1)


def finding_terms(c: Column | str) -> Column:
    """Tokens of a summary, each stripped of edge controls, empty ones dropped.

    NULL text gives an empty array.
    """
    tokens = F.transform(F.coalesce(split_findings(c), F.array().cast("array<string>")), strip_controls)
    return F.filter(tokens, lambda t: t != F.lit(""))
