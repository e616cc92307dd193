"""Physical plans: built-in expressions only, pruned scans, pruned partitions, few shuffles."""

import re

import pytest

from starloom.jobs import analytics, marts, staging
from starloom.jobs.context import raw_models

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [staging.stage_models, staging.tag_models, analytics.task_leaderboard,
                                 analytics.adoption_trend_weekly, marts.run_data_tests])
def test_core_jobs_run_without_python(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_staging_reads_only_the_raw_columns_and_shuffles_once(spark, data_dir):
    plan = plan_of(staging.stage_models(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<raw_data:string,ingested_at:timestamp,source_file:string>" in plan or \
        "struct<raw_data:string,ingested_at:timestamp,source_file:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_fact_rebuild_adds_no_shuffle_for_keys(spark, data_dir):
    from starloom.functions import utc_literal
    from starloom.plans.fact import full_refresh_fact

    plan = plan_of(full_refresh_fact(raw_models(spark, f"{data_dir}/sf0.001"), utc_literal("2024-07-15T00:00:00Z")))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_records_are_parsed_once_before_conditions_on_their_fields(spark):
    from starloom.plans.fact import fact_observations

    raw = spark.createDataFrame([('{"modelId": "a/1", "downloads": 500}', None, "1.json")], "raw_data string, ingested_at timestamp, source_file string")
    plan = plan_of(fact_observations(raw))
    assert plan.count("get_json_object(") == 1
    assert len(re.findall(r"parseJson\(raw_data#\d+, false, true\)", plan)) == 1
