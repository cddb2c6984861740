"""URL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def search_url(base: Column, term: Column) -> Column:
    """``base?text=<term>``: lower-cased, form-encoded as UTF-8 (space as '+')."""
    return F.concat(base, F.lit("?text="), F.url_encode(F.lower(term)))


def _remove_dot_segments(path: Column) -> Column:
    """RFC 3986 dot-segment removal over the path's segments, with a stack."""
    segs = F.split(path, "/", -1)
    stack = F.aggregate(
        F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(1))),
        F.array().cast("array<string>"),
        lambda acc, seg: F.when(seg == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(seg == ".", acc)
        .otherwise(F.array_append(acc, seg)),
    )
    last = F.element_at(segs, -1)
    trailing = (last == "..") | (last == ".")
    joined = F.concat(F.lit("/"), F.array_join(stack, "/"))
    return F.when(trailing & (F.size(stack) > 0), F.concat(joined, F.lit("/"))).otherwise(joined)


def resolve_link(page_url: Column, href: Column) -> Column:
    """An href resolved against its page url (RFC 3986); absolute hrefs unchanged.

    ``//host/x`` takes the page's scheme, ``/x`` its scheme and authority,
    ``?q`` replaces its query, ``#f`` its fragment, and a relative path is
    merged with the page's directory with dot segments removed.
    """
    scheme = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    authority = F.regexp_extract(page_url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    base_path = F.regexp_extract(page_url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    base_path = F.when(base_path == "", F.lit("/")).otherwise(base_path)
    without_frag = F.regexp_replace(page_url, r"#.*$", "")
    without_query = F.regexp_replace(without_frag, r"\?.*$", "")
    origin = F.concat(scheme, F.lit("://"), authority)
    ref_path = F.regexp_extract(href, r"^([^?#]*)", 1)
    ref_rest = F.regexp_extract(href, r"^[^?#]*(.*)$", 1)
    directory = F.regexp_replace(base_path, r"[^/]*$", "")
    merged = _remove_dot_segments(F.concat(directory, ref_path))
    rooted = _remove_dot_segments(ref_path)
    return (
        F.when(href.isNull(), F.lit(None).cast("string"))
        .when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href == "", without_frag)
        .when(href.startswith("#"), F.concat(without_frag, href))
        .when(href.startswith("?"), F.concat(without_query, href))
        .when(href.startswith("/"), F.concat(origin, rooted, ref_rest))
        .otherwise(F.concat(origin, merged, ref_rest))
    )
