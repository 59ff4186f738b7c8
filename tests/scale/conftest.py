import pytest


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
