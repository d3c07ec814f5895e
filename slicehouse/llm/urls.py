"""Column expressions for parsing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicehouse.llm.documents import ascii_lower, text_or_empty

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches the last two labels, or three for country-code suffixes such as co.uk and com.br.
DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))\z"
)


def host_of(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, 1))


def path_of(url: Column | str) -> Column:
    """Extract the path, without query or fragment. Empty if the URL is null or has no `://`."""
    return F.regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, 2)


def domain_of(host: Column | str) -> Column:
    """Extract a host's registered domain. A host without dots is returned unchanged."""
    return F.coalesce(
        F.nullif(F.regexp_extract(host, DOMAIN_PATTERN, 1), F.lit("")), host
    )


def suffix_of(host: Column | str) -> Column:
    """Extract a host's alphabetic top-level domain, ignoring any port; empty if none."""
    return F.regexp_extract(host, r"\.([a-z]+)\.?(?::[0-9]*)?\z", 1)
