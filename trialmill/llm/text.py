"""SQL expression builders for words, hosts and arrays, shared by the corpus operators."""

from __future__ import annotations

from trialmill.functions.sql import literal

WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
WHITESPACE_PATTERN = literal(r"[\x20\x09-\x0D]+")
_HOST_PATTERN = literal(
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def split_on_whitespace(text: str) -> str:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {WORD_PATTERN}, 0)"


def collapse_whitespace(text: str) -> str:
    """Replace each run of ASCII whitespace with a single space. Null yields an empty string."""
    return f"regexp_replace(coalesce({text}, ''), {WHITESPACE_PATTERN}, ' ')"


def extract_host(url: str) -> str:
    """Extract a URL's host in lowercase without a leading ``www.``, or null if it has none."""
    return f"nullif(regexp_replace(lower(regexp_extract({url}, {_HOST_PATTERN})), '^www[.]', ''), '')"


def let(body: str, /, **bindings: str) -> str:
    """Evaluate each expression once and bind it to a name visible to ``body`` and later bindings."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan(numbers: str, combine: str = "{} + {}") -> str:
    """Compute the inclusive scan of an array of non-negative numbers under an associative ``combine``.

    Each step doubles the lookback offset, so the scan takes O(n log n) time.
    Appending to an array one element at a time would take O(n^2).
    """
    lookback_expr = "coalesce(get(totals, place - shiftleft(1, level)), 0)"
    return let(
        f"""aggregate(
            sequence(0, int(log2(size(summands) + 1))), summands, (totals, level) ->
            transform(totals, (total, place) -> {combine.format("total", lookback_expr)}))""",
        summands=numbers,
    )
