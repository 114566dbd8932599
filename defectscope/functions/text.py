"""Comparing names and labels that people typed differently."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _accented_letters() -> tuple[str, str]:
    """All lower-case Latin letters with accents of their own, and the plain letter of each."""
    parts = ((chr(c), unicodedata.normalize("NFD", chr(c))) for c in chain(range(0xC0, 0x250), range(0x1E00, 0x1F00)))
    pairs = [(c, p[0]) for c, p in parts if len(p) > 1 and "a" <= p[0] <= "z"]
    return "".join(c for c, _ in pairs), "".join(p for _, p in pairs)


_ACCENTED, _PLAIN = _accented_letters()


def plain_label(text: Column) -> Column:
    """``text`` in lower case, without accents (composed or combining) and without any white space."""
    letters = F.translate(F.lower(text), _ACCENTED, _PLAIN)
    return F.regexp_replace(letters, r"[\p{M}\p{Z}\s]+", "")


@F.pandas_udf(T.StringType())
def common_spelling(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Names in Unicode form NFC and lower case, with single spaces inside and none around; null stays null.

    There is no built-in function for Unicode forms, so this runs in Python:
    apply it to tables of names, not to every row that has one.
    """
    for batch in names:
        yield batch.map(lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split()), na_action="ignore")
