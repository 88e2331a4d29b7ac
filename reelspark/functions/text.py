"""Text normalisation for matching names and titles that were typed differently.

Spark has no built-in Unicode normalisation or full case folding, so this one
step is a vectorised pandas UDF (Arrow batches, no per-row JVM round trip);
everything around it stays in built-in expressions.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors unpickle this module's functions by value, so they run even where the
# package is not installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalise_text(s: str | None) -> str | None:
    """NFKC, then full case folding, then trim and collapse white-space runs to one space."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


@F.pandas_udf(T.StringType())
def _normalise_batch(values: pd.Series) -> pd.Series:
    return values.map(normalise_text, na_action="ignore")


def normalised(c: str | Column) -> Column:
    """Column form of :func:`normalise_text`."""
    return _normalise_batch(F.col(c) if isinstance(c, str) else c)
