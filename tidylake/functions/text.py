"""Text normalisation used to find names and titles that differ only in form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


@pandas_udf(T.StringType())
def _nfkc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


def _collapsed(c: Column) -> Column:
    # (?U) takes white space as Unicode defines it; Java's plain \s is ASCII only.
    return F.regexp_replace(F.regexp_replace(c, r"(?U)\s+", " "), r"^ | $", "")


def tidy_name(c) -> Column:
    """NFC form, trimmed, inner white space (as Unicode defines it) collapsed to one space."""
    c = F.col(c) if isinstance(c, str) else c
    return _collapsed(_nfc(c))


def canonical_name(c) -> Column:
    """The tidy name in lower case."""
    return F.lower(tidy_name(c))


def normalized_title(c) -> Column:
    """NFKC form without markup tags, lower-cased, trimmed and white space collapsed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(_collapsed(F.regexp_replace(_nfkc(c), r"<[^>]*>", "")))
