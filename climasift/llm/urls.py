"""SQL expression builders for parsing, resolving and normalizing URLs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_ORIGIN = r"^[^:/?#]+://[^/?#]*"
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAMS = "utm_[a-z]+|fbclid|gclid|ref"


def host(url: str) -> str:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(f"coalesce(regexp_extract({url}, '://([^/?#]*)'), '')")


def path(url: str) -> str:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no host."""
    return f"coalesce(regexp_extract({url}, '://[^/?#]*([^?#]*)'), '')"


def resolve_url(reference: str, base_url: str) -> str:
    """Resolve ``reference`` against ``base_url`` to an absolute URL."""
    origin = f"regexp_extract({base_url}, r'{_ORIGIN}', 0)"
    base_dir = f"regexp_replace({path(base_url)}, '[^/]*$', '')"
    ref_path = f"regexp_extract({reference}, '^[^?#]*', 0)"
    segments = f"split(if(startswith({reference}, '/'), '', coalesce(nullif({base_dir}, ''), '/')) || {ref_path}, '/')"
    merge_lambda = (
        "(kept, segment) -> CASE segment WHEN '.' THEN kept"
        " WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1)) ELSE array_append(kept, segment) END"
    )
    full_path = f"array_join(aggregate({segments}, cast(array() AS array<string>), {merge_lambda}), '/')"
    return f"""CASE
        WHEN {reference} RLIKE '^[a-zA-Z][a-zA-Z0-9+.-]*:' THEN {reference}
        WHEN startswith({reference}, '//') THEN substring_index({base_url}, '//', 1) || {reference}
        WHEN {reference} RLIKE '^(#|$)' THEN {base_url}
        WHEN startswith({reference}, '?') THEN {origin} || {path(base_url)} || {reference}
        ELSE {origin} || {full_path} || regexp_replace({reference}, '^[^?#]*', '')
    END"""


def address(url: str) -> str:
    """Normalize a URL by lowercasing the scheme and host and dropping the fragment; null if there is no host."""
    origin = _ascii_lower(f"nullif(regexp_extract({url}, r'{_ORIGIN}', 0), '')")
    return f"({origin} || regexp_extract({url}, r'{_ORIGIN}([^#]*)'))"


def canonicalize_address(url_address: str) -> str:
    """Canonicalize an address using common redirect conventions.

    Upgrades HTTP to HTTPS and strips ``www.``, default ports, tracking parameters and the trailing slash.
    """
    canonical = url_address
    for pattern, replacement in (
        (r"^https?://(?:www\.)?([^/?:]*)(?::(?:80|443)\b)?", "https://$1"),
        (rf"(?<=[?&])(?:{_TRACKING_PARAMS})=[^&]*&?", ""),
        (r"^([^?]*?)/?(?:\?|(\?.*?)&?)?$", "$1$2"),
    ):
        canonical = f"regexp_replace({canonical}, r'{pattern}', '{replacement}')"
    return canonical


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
