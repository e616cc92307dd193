"""Rule-based labelling of values, compiled to one ``CASE`` expression each."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def classify_by_membership(col: Column | str, groups: Mapping[str, Iterable[str]], default: str) -> Column:
    """Label a value by the first group whose list contains it exactly; else ``default`` (NULL too)."""
    c = _c(col)
    expr = None
    for label, values in groups.items():
        cond = c.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def tier_by_threshold(col: Column | str, tiers: Sequence[tuple[str, float]], default: str) -> Column:
    """Label a measure by descending inclusive thresholds ``[(label, min), ...]``; else ``default``."""
    c = _c(col)
    expr = None
    for label, floor in sorted(tiers, key=lambda t: t[1], reverse=True):
        cond = c >= F.lit(floor)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def classify_by_rules(col: Column | str, rules: Sequence[tuple[str, str, object]], default: str) -> Column:
    """Apply ordered, case-sensitive rules; the first that matches gives the label.

    Each rule is ``(label, kind, arg)`` with ``kind`` one of ``"in"`` (exact
    list), ``"like"`` (one SQL pattern or a list of them, any may match) or
    ``"contains"`` (one substring or a list).  NULL matches no rule.
    """
    c = _c(col)
    expr = None
    for label, kind, arg in rules:
        if kind == "in":
            cond = c.isin(list(arg))
        elif kind in ("like", "contains"):
            items = [arg] if isinstance(arg, str) else list(arg)
            conds = [c.like(p) if kind == "like" else c.contains(p) for p in items]
            cond = conds[0]
            for more in conds[1:]:
                cond = cond | more
        else:
            raise ValueError(f"unknown rule kind {kind!r}")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
