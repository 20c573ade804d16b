"""Column expressions for web addresses."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def site(url: Column) -> Column:
    """The site of an address: what stands between its first ``://`` and the path, in lower case.

    Only A to Z are lower-cased.  Null if the address has no ``://`` or nothing behind it.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#\s]*)", 1)
    return F.when(host != "", F.translate(host, string.ascii_uppercase, string.ascii_lowercase))
