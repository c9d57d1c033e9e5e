"""Request pages, referer paths, referer parts and search keywords.

All of it is regular expressions and built-in URL decoding, evaluated inside
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters in which search engines pass the keyword.
KEYWORD_PARAMETERS = ("wd", "q")

# Placeholder for a referer that is missing or cannot be read.
UNKNOWN = "未知"

# Characters a URI reference may hold: unreserved and reserved ASCII, '%'
# escapes, '#', and any non-ASCII character that is neither a space nor a
# control character.
_URI_CHARS = r"^(?:[A-Za-z0-9\-_.!~*'();/?:@&=+$,\[\]#]|%[0-9A-Fa-f]{2}|[^\x00-\x7F\p{Z}\p{Cc}])*$"
_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*"

# Absolute http, https or ftp URL: host, path and '?query' groups.  User info,
# port and fragment are matched and dropped.  '_' and '|' are allowed.
REFERER_URL_RE = (
    r"^(?i:https?|ftp)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::[0-9]*)?(/[^?#]*)?(\?[^#]*)?(?:#.*)?$"
)


def page(request: Column) -> Column:
    """The request target before its first '?' ('' for a bare '?')."""
    return F.substring_index(request, "?", 1)


def thread(request: Column) -> Column:
    """The forum thread that a request shows, as written; NULL for other requests.

    A thread has two addresses: ``/thread-<digits>-...`` and
    ``/forum.php?mod=viewthread&tid=<digits>``, with parameters in any order.
    """
    short = F.regexp_extract(request, r"\A/thread-([0-9]+)-", 1)
    parameters = F.split(F.substring(request, len("/forum.php?") + 1, 1 << 30), "&")
    ids = F.filter(parameters, lambda p: p.rlike(r"\Atid=[0-9]+\z"))
    shown = request.startswith("/forum.php?") & F.array_contains(parameters, "mod=viewthread")
    return F.when(short != "", short).when(shown, F.substring(F.get(ids, 0), len("tid=") + 1, 1 << 30))


def is_uri_reference(url: Column) -> Column:
    """True when ``url`` parses as a URI reference.

    The checks are: only URI characters, well-formed escapes, at most one
    '#', no '[' or ']' before the query, a well-formed scheme when a ':'
    comes before the first '/', '?' or '#', and something after a scheme.
    """
    head = F.regexp_extract(url, r"^([^?#]*)", 1)
    # An IPv6 host stands in brackets; nothing else before the query may.
    head = F.regexp_replace(head, r"^((?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/\[\]@]*@)?)\[[0-9A-Fa-f:.]+\](?=[:/]|$)", "$1host")
    return (
        url.rlike(_URI_CHARS)
        & url.rlike(r"^[^#]*(#[^#]*)?$")
        & ~head.rlike(r"[\[\]]")
        & (~url.rlike(r"^[^/?#]*:") | url.rlike("^" + _SCHEME + ":"))
        & ~url.rlike("^(" + _SCHEME + ":)?(//)?$")
        | (url == "")
    )


def referer_path(url: Column) -> Column:
    """Decoded path of a referer; '未知' for '-' or an invalid reference.

    The path is what follows scheme and authority up to '?' or '#',
    percent-decoded as UTF-8 with '+' kept; '' when there is none (an opaque
    reference such as ``mailto:x`` has none).
    """
    raw = F.regexp_extract(url, "^(?:" + _SCHEME + ":)?(?://[^/?#]*)?([^?#]*)", 1)
    opaque = url.rlike("^" + _SCHEME + ":[^/]")
    decoded = F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    return (
        F.when(url.isNull(), F.lit(None).cast("string"))
        .when((url == "-") | ~is_uri_reference(url), F.lit(UNKNOWN))
        .when(opaque, F.lit(""))
        .otherwise(F.coalesce(decoded, F.lit(UNKNOWN)))
    )


def referer_parts(url: Column) -> dict[str, Column]:
    """Undecoded ``ref_host, ref_path, ref_query`` of an http, https or ftp URL.

    Other referers give NULL for all three.  ``ref_query`` is NULL without a
    '?' and '' for a bare one.
    """
    ok = F.coalesce(url.rlike(REFERER_URL_RE), F.lit(False))
    query = F.regexp_extract(url, REFERER_URL_RE, 3)
    return {
        "ref_host": F.when(ok, F.regexp_extract(url, REFERER_URL_RE, 1)),
        "ref_path": F.when(ok, F.regexp_extract(url, REFERER_URL_RE, 2)),
        "ref_query": F.when(ok & (query != ""), F.substring(query, 2, 1 << 30)),
    }


def decode_query_value(value: Column) -> Column:
    """Percent-decode a query value as UTF-8 with '+' as space.

    Escapes that are not '%' and two hex digits are kept as written.
    """
    guarded = F.regexp_replace(value, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(guarded), value)


def normalize_keyword(text: Column) -> Column:
    """Lower-case, trim and collapse inner white space to one space."""
    lowered = F.lower(text)
    collapsed = F.regexp_replace(lowered, r"[\s\p{Z}]+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def search_keyword(query: Column, names: tuple[str, ...] = KEYWORD_PARAMETERS) -> Column:
    """Keyword of the first query parameter named exactly one of ``names``.

    NULL when there is no such parameter or its keyword is empty.
    """
    params = F.filter(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1).isin(*names))
    raw = F.regexp_extract(F.get(params, 0), r"^[^=]*=(.*)$", 1)
    keyword = normalize_keyword(decode_query_value(raw))
    return F.when(keyword != "", keyword)


def with_request_page(df, col: str = "request_url", out: str = "page"):
    """Add the request page (text before the first '?')."""
    return df.withColumn(out, page(F.col(col)))


def with_referer_path(df, col: str = "from_url", out: str = "refer"):
    """Add the decoded referer path ('未知' for '-' or invalid references)."""
    return df.withColumn(out, referer_path(F.col(col)))


def with_referer_parts(df, col: str = "http_referer"):
    """Add undecoded ``ref_host, ref_path, ref_query`` of the referer."""
    return df.withColumns(referer_parts(F.col(col)))
