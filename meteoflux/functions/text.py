"""City spelling normal form. Unicode normalization has no Spark built-in, so it is a
small vectorized Python helper, applied to distinct city strings only."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Runs of the characters with the Unicode property White_Space. `\s` has U+001C to U+001F too,
# which are separators but no white space.
SPACES = re.compile(r"[^\S\x1c-\x1f]+")


def normal_form_text(s: str | None) -> str | None:
    """NFC, outer white space removed, inner runs made one space, then lower case."""
    if s is None:
        return None
    return " ".join(w for w in SPACES.split(unicodedata.normalize("NFC", s)) if w).lower()


def city_normal_form(city: Column) -> Column:
    """`normal_form_text` as a pandas UDF over a column.

    The function body imports only the standard library, so Python workers need
    nothing of this package installed.
    """
    pattern = SPACES.pattern

    def normal_forms(cities):
        import re
        import unicodedata as ud
        return cities.map(lambda s: None if s is None else " ".join(
            w for w in re.split(pattern, ud.normalize("NFC", s)) if w).lower())

    return F.pandas_udf(normal_forms, T.StringType())(city)
