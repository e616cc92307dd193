"""Column-level functions: keys, text cleaning, time, exact rounding, rules and JSON fields."""

from starloom.functions.classify import classify_by_membership, classify_by_rules, tier_by_threshold
from starloom.functions.json import field, field_kind, field_text, parse, project_json
from starloom.functions.keys import surrogate_key, surrogate_key_of, timestamp_text
from starloom.functions.numeric import div_round_half_up, rounded_mean, safe_ratio
from starloom.functions.text import clean_string
from starloom.functions.time import (
    age_days,
    calendar_attributes,
    date_key,
    hours_between,
    month_start,
    parse_timestamp,
    utc_literal,
    week_start,
)

__all__ = [
    "age_days", "calendar_attributes", "classify_by_membership", "classify_by_rules", "clean_string",
    "date_key", "div_round_half_up", "field", "field_kind", "field_text", "hours_between", "month_start",
    "parse", "parse_timestamp", "project_json", "rounded_mean", "safe_ratio", "surrogate_key",
    "surrogate_key_of", "tier_by_threshold", "timestamp_text", "utc_literal", "week_start",
]
