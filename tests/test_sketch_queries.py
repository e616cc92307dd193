"""The approximate queries against exact brute-force answers, within their stated error bounds."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.jobs import analytics
from starloom.jobs.context import tagged_models


def _mid(raw):
    return F.get_json_object(raw.raw_data, "$.modelId")


def test_download_quantiles_rank_within_one_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    tagged = tagged_models(spark, tables).where(F.col("pipeline_tag").isNotNull())
    values = {}
    for r in tagged.groupBy("pipeline_tag").agg(F.sort_array(F.collect_list("downloads_count")).alias("v")).collect():
        values[r.pipeline_tag] = r.v
    for r in analytics.approx_download_quantiles(spark, tables).collect():
        v = values[r.pipeline_tag]
        assert r.models == len(v)
        tol = max(1, math.floor(0.01 * len(v)))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
