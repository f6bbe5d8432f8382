"""Name normalisation for catalog matching.

Spark has no Unicode NFKC normalisation or case folding among its built-in
functions, so this one step is an Arrow-batched pandas UDF.  It runs once
per catalog name, never in a hot join path.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalize_name_py(name: str | None) -> str | None:
    """NFKC, case-fold, trim white space and collapse inner runs to one space."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return " ".join(folded.split())


@F.pandas_udf(StringType())
def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_py, na_action="ignore")


def normalize_name(col: Column) -> Column:
    """Column version of :func:`normalize_name_py`."""
    return _normalize_names(col)
