"""String functions: trimming, tokenising, route names and key-derived partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by strip_ws: ASCII white space, as Java's \s.
_EDGE_WS = r"^\s+|\s+$"
# Route names become folder names. Spark escapes special characters in them, up to three
# characters for each byte, and file systems allow 255 bytes for the whole name.
_NAME_BYTES = 200


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks), unlike ``trim`` which removes spaces only."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def split_tokens(c, sep: str | None = None) -> Column:
    """Split text into an array of tokens.

    With ``sep`` set, every token is terminated by ``sep`` and whatever follows the last
    separator is dropped. Without it, tokens are maximal runs of characters other than
    spaces and tabs. Empty text gives an empty array.
    """
    c = _col(c)
    if sep is None:
        return F.regexp_extract_all(c, F.lit(r"[^ \t]+"), 0)
    parts = F.split(c, F.lit(sep), -1)
    return F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))


def key_partition(key, n: int = 2) -> Column:
    """Partition for a message key such as ``Key7``: the integer after a three-character prefix, modulo ``n``."""
    number = _col(key).substr(F.lit(4), F.lit(1 << 30)).try_cast("bigint")
    return F.pmod(number, F.lit(n)).cast("int")


def valid_name(c) -> Column:
    """True when a value can name a route's folder and is the same when read back."""
    escaped = F.octet_length(_col(c)) + 2 * F.octet_length(F.regexp_replace(_col(c), r"[A-Za-z0-9_.-]", ""))
    return F.coalesce((_col(c) != "") & (escaped <= _NAME_BYTES), F.lit(False))


def route_name(*cols) -> Column:
    """Join route parts with ``_``, as in ``Inv1_P11``."""
    return F.concat_ws("_", *[_col(c) for c in cols])
