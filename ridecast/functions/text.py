"""Text expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy(c: str | Column) -> Column:
    """Text without spaces at its ends, A-Z in lower case."""
    return F.translate(F.trim(c), string.ascii_uppercase, string.ascii_lowercase)
