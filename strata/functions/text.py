"""Text clean-up and code decoding for raw CRM and ERP columns.

"Blanks" below means the space character U+0020 only, which is what SQL
``TRIM`` removes; tabs and carriage returns are kept as data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code tables of the typed layer: trimmed, upper-cased code -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country codes expanded by the location load (compared after trimming, case-sensitive).
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}

UNKNOWN = "n/a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Leading and trailing blanks removed; NULL stays NULL."""
    return F.trim(_col(c))


def decode_code(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Look a code up after trimming blanks and upper-casing it.

    Codes missing from ``mapping`` and NULL both give ``default``.
    """
    key = F.upper(F.trim(_col(c)))
    expr = None
    for code, label in mapping.items():
        expr = (F.when(key == code, label) if expr is None
                else expr.when(key == code, label))
    return F.lit(default) if expr is None else expr.otherwise(default)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove ``prefix`` (case-sensitive, nothing trimmed first) when present."""
    s = _col(c)
    return F.when(s.startswith(prefix), F.substring(s, len(prefix) + 1, 2**31 - 1)).otherwise(s)


def remove_char(c: Column | str, char: str) -> Column:
    """Every occurrence of ``char`` removed; NULL stays NULL."""
    return F.replace(_col(c), F.lit(char), F.lit(""))


def expand_country(c: Column | str, codes: Mapping[str, str] = COUNTRY_CODES,
                   default: str = UNKNOWN) -> Column:
    """Country code to name: trimmed text looked up case-sensitively in
    ``codes``; blank or NULL gives ``default``; anything else the trimmed text."""
    raw = _col(c)
    t = F.trim(raw)
    expr = F.when(raw.isNull() | (t == ""), default)
    for code, name in codes.items():
        expr = expr.when(t == code, name)
    return expr.otherwise(t)


def category_of_key(c: Column | str) -> Column:
    """Category id of a composite product key: its first five characters with
    every ``-`` turned into ``_`` (``CO-RF-FR-R92B`` -> ``CO_RF``)."""
    return F.replace(F.substring(_col(c), 1, 5), F.lit("-"), F.lit("_"))


def product_of_key(c: Column | str) -> Column:
    """Product part of a composite key: characters 7 onward, ``''`` when the
    key is shorter (the separator at character 6 is dropped)."""
    return F.substring(_col(c), 7, 2**31 - 1)
