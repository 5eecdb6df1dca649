"""A mart that fails its data tests never replaces the stored one."""

import pytest

from tideline.plans import complaints as C
from tideline.plans import cross_source as X
from tideline.plans.context import Load
from tideline.plans.cross_source_jobs import inputs_of, publish_mart
from tideline.plans.request_jobs import _publish_mart
from tideline.storage import run_dir


@pytest.mark.parametrize("publish, build", [
    (publish_mart, lambda load: X.cross_source_daily(inputs_of(load))),
    (_publish_mart, lambda load: C.complaints_daily(load.staged_requests())),
])
def test_failing_mart_leaves_the_stored_one(spark, sf0001, publish, build):
    path = run_dir(spark, "test_publishing")
    stored = publish(spark, build(Load(spark, sf0001)), path)
    before = sorted(map(str, stored.collect()))
    with pytest.raises(Exception, match="grain"):
        publish(spark, stored.unionByName(stored), path)
    assert before and sorted(map(str, stored.collect())) == before
