"""Text column functions.

Cleaning trims U+0020 spaces only: tabs, newlines, no-break spaces, case and
Unicode form are kept, so ``'Ireland'``, ``'ireland'`` and ``'\\tIreland'``
stay separate groups.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Executors receive this module's UDFs by value, so they run without the
# package being installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def strip_spaces(col: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces and nothing else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" "))


@F.pandas_udf(StringType())
def fold_text(values: pd.Series) -> pd.Series:
    """Fold a spelling for variant detection: strip outer Unicode white space,
    normalise to NFC, then apply Unicode default lower-casing."""
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower())


def normalize_url(col: str | Column) -> Column:
    """Lower-case a URL and drop one trailing slash."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    return F.regexp_replace(c, "/\\z", "")
