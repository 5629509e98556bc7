"""Text normalisation for grouping free-typed values such as city names.

A city key is the city with surrounding white space removed, put in Unicode NFC
form and lower-cased, so case, blanks and composed versus decomposed accents do
not split a city. NULL and empty keys become NULL.

Spark has no Unicode normalisation function, so the key is computed by a
vectorised pandas UDF — but only once per *distinct spelling*, never per row:
spellings are few compared with rows, and the spelling-to-key mapping is then
joined back (broadcast when its size check passes).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import broadcast_if_small


def city_key_of(value: str | None) -> str | None:
    """Key of one spelling (plain Python, used by the UDF and by tests)."""
    if value is None:
        return None
    import unicodedata

    key = unicodedata.normalize("NFC", value.strip()).lower()
    return key or None


@F.pandas_udf(T.StringType())
def city_key(values: pd.Series) -> pd.Series:
    return values.map(city_key_of, na_action="ignore").astype(object)


def with_city_key(df: DataFrame, column: str = "city", key_column: str = "city_key") -> DataFrame:
    """Adds ``key_column`` holding the normalised key of ``column``."""
    spellings = df.select(F.col(column).alias("_spelling")).where(F.col("_spelling").isNotNull()).distinct()
    mapping = spellings.select("_spelling", city_key(F.col("_spelling")).alias(key_column))
    joined = df.join(broadcast_if_small(mapping), F.col(column) == F.col("_spelling"), "left")
    return joined.drop("_spelling")
