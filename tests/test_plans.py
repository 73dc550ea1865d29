"""Physical plans of the main operators: no row-at-a-time Python and no single-partition step."""

import os

import pytest

from clickwise.operators import events, history, interactions, metrics
from clickwise.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stages(spark):
    return jobs.pipeline(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def _checked(df):
    plan = _plan(df)
    assert "BatchEvalPython" not in plan, plan
    assert "SinglePartition" not in plan, plan
    return plan


def test_cleaning_reads_only_clicks(stages):
    plan = _checked(events.clean_click_events(stages.page_events()))
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,page_click_op)" in plan


def test_history_and_feature_plans(stages):
    _checked(history.build_requests(stages.split().where("split = 'test'")))
    _checked(interactions.attach_ids(stages.clean(), stages.codes()))
    _checked(metrics.request_metrics(stages.requests(), stages.content_recommendations("onehot"),
                                     histories="prefix"))
