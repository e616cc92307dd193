"""Business classification of staged models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import rules
from starloom.functions.classify import classify_by_membership, classify_by_rules, tier_by_threshold
from starloom.functions.numeric import safe_ratio
from starloom.functions.time import age_days
from starloom.plans.staging import STG_MODELS_COLUMNS

TAGGED_COLUMNS = STG_MODELS_COLUMNS + [
    "domain_group", "popularity_tier", "author_type", "model_age_days", "likes_per_1k_downloads",
]


def domain_group(tag: Column | str = "pipeline_tag") -> Column:
    return classify_by_membership(tag, rules.DOMAIN_GROUPS, rules.OTHER_DOMAIN)


def popularity_tier(downloads: Column | str = "downloads_count") -> Column:
    return tier_by_threshold(downloads, rules.POPULARITY_TIERS, rules.POPULARITY_DEFAULT)


def author_type(author: Column | str = "author") -> Column:
    return classify_by_rules(author, rules.AUTHOR_TYPE_RULES, rules.AUTHOR_TYPE_DEFAULT)


def author_tier(total_downloads: Column | str = "total_downloads") -> Column:
    return tier_by_threshold(total_downloads, rules.AUTHOR_TIERS, rules.AUTHOR_TIER_DEFAULT)


def tag_models(staged: DataFrame, as_of: Column) -> DataFrame:
    """Add domain group, popularity tier, author type, age in days and likes per 1,000 downloads.

    All five are row-local expressions fused into one projection; ``as_of``
    may be a literal (one run time) or a column (a per-row run time).
    Columns beyond the staged ones are passed on after the tagged columns.
    """
    computed = {
        "domain_group": domain_group(),
        "popularity_tier": popularity_tier(),
        "author_type": author_type(),
        "model_age_days": age_days("created_at", as_of).cast("int"),
        "likes_per_1k_downloads": safe_ratio("likes_count", "downloads_count", 1000, 4),
    }
    passed_on = [c for c in staged.columns if c not in TAGGED_COLUMNS]
    return staged.select(*[computed[c].alias(c) if c in computed else F.col(c) for c in TAGGED_COLUMNS], *passed_on)
