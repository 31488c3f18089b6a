"""Links on web pages: resolving references against the address of their page (RFC 3986)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme, //authority, path, ?query; a fragment may follow
_PARTS = r"^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"


def _parts(url: Column) -> list[Column]:
    """The four parts of an address, with their marks; an absent part is empty text."""
    return [F.regexp_extract(url, _PARTS, i) for i in range(1, 5)]


def _without_dots(path: Column) -> Column:
    """A path in which ``.`` and ``..`` are carried out."""
    steps = F.split(path, "/")
    last = F.element_at(steps, -1)
    kept = F.aggregate(
        F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done).when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                            .otherwise(F.array_append(done, step)))
    ended = F.when(last.isin(".", ".."), F.array_append(kept, F.lit(""))).otherwise(kept)
    return F.when(path.startswith("/"), F.concat(F.lit("/"), F.array_join(ended, "/"))).otherwise(path)


def _address(scheme: Column, authority: Column, path: Column, query: Column) -> Column:
    """Parts put together, scheme and host in lower case; what stands before ``@`` keeps its case."""
    user = F.regexp_extract(authority, "^//.*@", 0)
    host = F.lower(F.substr(authority, F.length(user) + 1))
    return F.concat(F.when(scheme != "", F.concat(F.lower(scheme), F.lit(":"))).otherwise(""), user, host, path, query)


def plain_url(url: Column) -> Column:
    """An address without its fragment, scheme and host in lower case; all else is kept."""
    return _address(*_parts(url))


def resolve_url(base: Column, reference: Column) -> Column:
    """The address that ``reference`` means on the page ``base``, in the form of :func:`plain_url`."""
    base_scheme, base_host, base_path, base_query = _parts(base)
    scheme, host, path, query = _parts(F.regexp_replace(reference, r"^\s+|\s+$", ""))
    folder = F.when((base_host != "") & (base_path == ""), "/").otherwise(F.regexp_extract(base_path, "^.*/", 0))
    own_place = (scheme != "") | (host != "")
    return _address(
        F.when(scheme != "", scheme).otherwise(base_scheme),
        F.when(own_place, host).otherwise(base_host),
        F.when(own_place | path.startswith("/"), _without_dots(path)).when(path == "", base_path)
         .otherwise(_without_dots(F.concat(folder, path))),
        F.when(own_place | (path != "") | (query != ""), query).otherwise(base_query))
