"""Payload bytes to text, and UTF-8 well-formedness."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python steps of this module run on executors; ship their code by value so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def payload_text(value: Column) -> Column:
    """Decode a binary payload as UTF-8, replacing each ill-formed sequence by
    U+FFFD (maximal-subpart practice). Null stays null, empty gives ''."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (null for a null payload)."""
    return F.is_valid_utf8(value.cast("string"))


@F.pandas_udf(T.IntegerType())
def first_invalid_utf8_index(values: pd.Series) -> pd.Series:
    """0-based byte index where the first ill-formed UTF-8 sequence starts,
    or null for well-formed (or null) payloads. Applied only to the rare rows
    that fail ``is_valid_utf8``, so the Python step stays small."""

    def locate(b):
        if b is None:
            return None
        try:
            bytes(b).decode("utf-8", "strict")
        except UnicodeDecodeError as err:
            return err.start
        return None

    return values.map(locate).astype("Int32")
