"""Surrogate keys built from natural keys.

A key is the lowercase hex MD5 of the parts rendered as text and joined with
``-``.  Any NULL part makes the whole key NULL (``concat`` propagates NULL,
unlike ``concat_ws`` which would silently hash an empty string).
Timestamps are rendered with a fixed six-digit fraction so that a zero
fraction does not change the text that is hashed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# Text form of timestamps inside keys: always six fractional digits.
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
KEY_SEPARATOR = "-"


def timestamp_text(col: Column | str) -> Column:
    """Render a timestamp in the fixed key format, in the session time zone."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, KEY_TIMESTAMP_FORMAT)


def surrogate_key(*parts: Column | str) -> Column:
    """MD5 of the parts joined with ``-``; NULL when any part is NULL.

    Timestamp parts must be passed through :func:`timestamp_text` by the
    caller when their column type is not known here; string columns are
    hashed as they are, other types are cast to text.
    """
    if not parts:
        raise ValueError("surrogate_key needs at least one part")
    cols: list[Column] = []
    for i, p in enumerate(parts):
        c = F.col(p) if isinstance(p, str) else p
        if i:
            cols.append(F.lit(KEY_SEPARATOR))
        cols.append(c.cast("string"))
    return F.md5(F.concat(*cols))


def surrogate_key_of(df, *names: str) -> Column:
    """Like :func:`surrogate_key` but renders timestamp columns of ``df`` in the key format."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [timestamp_text(n) if isinstance(types.get(n), TimestampType) else F.col(n) for n in names]
    return surrogate_key(*parts)
