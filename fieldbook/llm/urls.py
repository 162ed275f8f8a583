"""Column expressions for parsing URLs. Malformed URLs never raise an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_AUTHORITY_PATTERN = (
    r"(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?"
)
_URL_PATTERN = rf"^(?:{_AUTHORITY_PATTERN})?([^?#]*)(?:\?([^#]*))?"
_HOST, _PORT, _PATH, _QUERY = range(1, 5)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.lower(F.regexp_extract(F.trim(url), _URL_PATTERN, group))


def extract_host(url: Column) -> Column:
    """Return the lowercase host without a leading ``www.``, or null if the URL has no host."""
    return F.nullif(
        F.regexp_replace(_extract_url_part(url, _HOST), r"^www\d*\.|\.$", ""), F.lit("")
    )


def url_key(url: Column) -> Column:
    """Return a canonical SURT-style key that sorts a site's pages together, such as ``com,example)/a?x=1&y=2``.

    The key is lowercase, has sorted query parameters, and omits the scheme, user info, ports 80 and 443, trailing slash
    and fragment. A null URL yields an empty key.
    """
    reversed_host = F.array_join(F.reverse(F.split(extract_host(url), r"\.")), ",")
    port = F.when(
        ~_extract_url_part(url, _PORT).isin("", "80", "443"),
        _extract_url_part(url, _PORT),
    )
    path = F.regexp_replace(_extract_url_part(url, _PATH), r"^/|/$", "")
    query = F.array_join(
        F.sort_array(F.split(F.nullif(_extract_url_part(url, _QUERY), F.lit("")), "&")),
        "&",
    )
    return F.concat_ws(
        "?", F.concat_ws(")/", F.concat_ws(":", reversed_host, port), path), query
    )
