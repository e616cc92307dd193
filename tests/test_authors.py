"""The author dimension and its tier report on made-up models, with results worked out by hand."""

import datetime as dt
import hashlib

from starloom.plans.analytics import author_tier_mix
from starloom.plans.dimensions import dim_authors

DAY = dt.datetime(2024, 5, 1)
MODELS = [
    # model_id, author, pipeline_tag, library_name, downloads, likes, created_at, updated_at
    ("owl/1", "owl", "b-task", None, 60_000_000, 5, DAY, DAY + dt.timedelta(days=9)),
    ("owl/2", "owl", "a-task", "lib", 50_000_001, 2, None, DAY + dt.timedelta(days=3)),
    ("elk/1", "elk", None, None, 999_999, 0, None, None),
    ("Elk/1", "Elk", "a-task", "lib", 1_000_000, 1, DAY, DAY),
    ("bare", None, "a-task", "lib", 500, 1, DAY, DAY),
]
SCHEMA = ("model_id string, author string, pipeline_tag string, library_name string, downloads_count long, likes_count long, "
          "created_at timestamp, updated_at timestamp")


def test_author_rows(spark):
    got = {row.author_name: row for row in dim_authors(spark.createDataFrame(MODELS, SCHEMA)).collect()}
    assert set(got) == {"owl", "elk", "Elk"}
    owl, elk = got["owl"], got["elk"]
    assert owl.author_key == hashlib.md5(b"owl").hexdigest() and owl.author_type == "Community"
    assert (owl.total_models, owl.total_downloads, owl.total_likes) == (2, 110_000_001, 7)
    assert (owl.avg_downloads_per_model, owl.max_model_downloads) == (55_000_001, 60_000_000)
    assert (owl.first_model_date, owl.last_activity_date) == (DAY, DAY + dt.timedelta(days=9))
    assert (owl.primary_task, owl.primary_library, owl.author_tier) == ("a-task", "lib", "Tier 1 - Major")
    assert (elk.primary_task, elk.primary_library, elk.author_tier) == ("Unknown", "Unknown", "Tier 4 - Emerging")
    assert (elk.first_model_date, elk.last_activity_date, got["Elk"].author_tier) == (None, None, "Tier 3 - Growing")


def test_tier_mix(spark):
    got = author_tier_mix(dim_authors(spark.createDataFrame(MODELS, SCHEMA))).collect()
    assert sorted(map(tuple, got)) == [
        ("Tier 1 - Major", "Community", 1, 2, 110_000_001),
        ("Tier 3 - Growing", "Community", 1, 1, 1_000_000),
        ("Tier 4 - Emerging", "Community", 1, 1, 999_999),
    ]
