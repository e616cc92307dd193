"""Typed access to top-level fields of JSON records held as text.

Records are parsed once into Spark's ``VARIANT`` and fields are then read
with ``variant_get``: a missing path or a JSON null gives SQL NULL.  Strict
parsing raises on malformed text; the lenient form turns it into NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON value kinds reported by :func:`field_kind`.
ABSENT, JSON_NULL, INTEGER, OTHER = "absent", "null", "integer", "other"

_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(col: Column | str, lenient: bool = False) -> Column:
    """Parse JSON text into a variant; malformed text raises unless ``lenient``."""
    return F.try_parse_json(_c(col)) if lenient else F.parse_json(_c(col))


def field(variant: Column | str, name: str, type_: str = "string", lenient: bool = False) -> Column:
    """Top-level field ``name`` cast to ``type_``; absent or null gives NULL.

    With ``lenient`` a value that cannot be cast also gives NULL; otherwise
    the cast raises, so bad counts are not silently zeroed.
    """
    path = f"$.{name}" if name.isidentifier() else f"$['{name}']"
    getter = F.try_variant_get if lenient else F.variant_get
    return getter(_c(variant), path, type_)


def project_json(df: DataFrame, col: str, fields: Mapping[str, tuple[str, str]], keep: list[str] | None = None,
                 lenient: bool = False) -> DataFrame:
    """Extract, cast and rename JSON fields: ``{output: (json_field, type)}``.

    ``keep`` lists input columns carried along unchanged.
    """
    v = parse(col, lenient)
    tmp = "__record"
    parsed = df.withColumn(tmp, v)
    out = [F.col(k) for k in (keep or [])]
    out += [field(tmp, src, typ, lenient).alias(name) for name, (src, typ) in fields.items()]
    return parsed.select(*out)


def field_kind(variant: Column | str, name: str) -> Column:
    """Classify a field's JSON value: absent, null, integer (any sign) or other."""
    raw = field(variant, name, "variant")
    type_name = F.schema_of_variant(raw)
    integral = type_name.isin(*_INTEGRAL_TYPES) | type_name.rlike(r"^DECIMAL\(\d+,0\)$")
    return (F.when(raw.isNull(), F.lit(ABSENT))
            .when(F.is_variant_null(raw), F.lit(JSON_NULL))
            .when(integral, F.lit(INTEGER))
            .otherwise(F.lit(OTHER)))


def field_text(variant: Column | str, name: str) -> Column:
    """A field as text: strings as they are, other scalars in their JSON form; NULL if absent or null."""
    raw = field(variant, name, "variant")
    return F.when(~F.is_variant_null(raw), F.try_variant_get(raw, "$", "string"))
