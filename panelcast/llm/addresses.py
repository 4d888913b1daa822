"""Column expressions for parsing URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path without the query string or fragment; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)
