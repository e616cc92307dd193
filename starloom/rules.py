"""Business rules of the model catalog: classification lists, tiers and run defaults.

These values define the published categories; they must stay exactly as
listed for results to agree with the catalog's reports.
"""

from __future__ import annotations

# Domain group of a model, by its exact pipeline tag.  Anything else, NULL
# included, is "Other".
DOMAIN_GROUPS: dict[str, list[str]] = {
    "NLP": [
        "text-generation", "text-classification", "token-classification", "question-answering",
        "summarization", "translation", "fill-mask", "zero-shot-classification", "sentence-similarity",
    ],
    "Computer Vision": [
        "image-classification", "object-detection", "image-segmentation", "image-to-text",
        "text-to-image", "depth-estimation",
    ],
    "Audio": ["automatic-speech-recognition", "audio-classification", "text-to-speech"],
    "RL & Robotics": ["reinforcement-learning", "robotics"],
    "Tabular": ["tabular-classification", "tabular-regression"],
    "Embeddings": ["feature-extraction"],
}
OTHER_DOMAIN = "Other"

# Pipeline tags accepted by the staging data test (exact text).
ACCEPTED_TASK_TAGS: list[str] = [
    "text-generation", "text-classification", "token-classification", "question-answering",
    "summarization", "translation", "image-classification", "object-detection", "image-segmentation",
    "automatic-speech-recognition", "audio-classification", "text-to-image", "image-to-text",
    "sentence-similarity", "feature-extraction", "fill-mask", "zero-shot-classification",
    "reinforcement-learning", "robotics", "tabular-classification", "text-to-video", "multimodal",
    "audio-text-to-text",
]

# Popularity tier of a model by downloads: label and inclusive minimum.
POPULARITY_TIERS: list[tuple[str, int]] = [
    ("Mega", 1_000_000),
    ("Popular", 100_000),
    ("Growing", 10_000),
]
POPULARITY_DEFAULT = "Emerging"

# Tier of an author by total downloads: label and inclusive minimum.
AUTHOR_TIERS: list[tuple[str, int]] = [
    ("Tier 1 - Major", 100_000_000),
    ("Tier 2 - Notable", 10_000_000),
    ("Tier 3 - Growing", 1_000_000),
]
AUTHOR_TIER_DEFAULT = "Tier 4 - Emerging"

# Authors counted as major labs (exact, case-sensitive names).
MAJOR_LABS: list[str] = [
    "meta-llama", "google", "microsoft", "facebook", "bigscience", "EleutherAI", "stabilityai",
    "mistralai", "openai", "deepseek-ai",
]
# Ordered author-type rules: first match wins; NULL falls to the default.
AUTHOR_TYPE_RULES = [
    ("Major Lab", "in", MAJOR_LABS),
    ("Academic", "contains", ["university", "academic"]),
]
AUTHOR_TYPE_DEFAULT = "Community"

# Labels used when a dimension has no curated value.
UNKNOWN = "Unknown"
NO_DESCRIPTION = "No description"

# Staging floor on downloads (inclusive) and where the calendar starts.
MIN_DOWNLOADS = 100
CALENDAR_START = "2020-01-01"

# Extract sizes and source labels of the daily ingestion.
MODEL_EXTRACT_SIZE = 1000
DATASET_EXTRACT_SIZE = 500
MODEL_SOURCE_LABEL = "hub_api_models"
DATASET_SOURCE_LABEL = "hub_api_datasets"

# Freshness thresholds in hours and fact recency in days.
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48
FACT_RECENCY_DAYS = 2
