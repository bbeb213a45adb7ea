import pytest

from fanpulse.operators.joins import BROADCAST_ROWS_SETTING


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, setting):
    """Run a test twice: with default settings, and with the shuffle joins used for lookups too large to broadcast."""
    if request.param == "shuffled":
        setting(BROADCAST_ROWS_SETTING, "0")
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
