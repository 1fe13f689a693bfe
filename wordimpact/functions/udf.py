"""The few per-value helpers that Spark has no built-in for.

Spark SQL has no Unicode normalization function, so NFC runs as an
Arrow-batched pandas UDF.  Callers apply it to distinct values after a
pre-aggregation wherever they can, so the Python cost grows with the number
of distinct names rather than with the number of rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else t)


def nfc(c: str | Column) -> Column:
    """Unicode NFC form of a text; NULL stays NULL."""
    return _nfc(F.col(c) if isinstance(c, str) else c)


@pandas_udf(StringType())
def _nfd(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFD", t) if isinstance(t, str) else t)


def nfd(c: str | Column) -> Column:
    """Unicode NFD form of a text, accents apart from their letters; NULL stays NULL."""
    return _nfd(F.col(c) if isinstance(c, str) else c)
