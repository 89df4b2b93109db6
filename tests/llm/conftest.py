import re

import pytest

from tests.llm.corpus import documents
from tests.support import plan_of, written_plans


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture
def assert_native():
    """Assert that a result and all stages materialized in the test avoid Python UDFs and Cartesian/nested loop joins."""

    def assert_native_plan(df):
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join([*plans, plan_of(df)])
        )

    with written_plans() as plans:
        yield assert_native_plan
