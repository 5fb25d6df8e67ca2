"""Normal form of product names, used only to find spelling variants.

VAT rates match product names exactly; this normal form (Unicode NFC, outer
white space removed, lower case) exists to report names that miss a rate only
because of their spelling.  Spark has no Unicode normalisation function, so the
per-value step is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerlens.functions.money import col


def normal_name_value(name: str | None) -> str | None:
    """Python form of the normal name, for drivers of small lookups and tests."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


def normal_name(name: Column | str) -> Column:
    """NFC, trimmed, lower-cased name; NULL stays NULL."""

    # Defined inside so the UDF ships by value: executors need not install this package.
    def normalise(names):
        import unicodedata as ud

        return names.map(lambda s: ud.normalize("NFC", s).strip().lower(), na_action="ignore")

    return pandas_udf(normalise, StringType())(col(name))
