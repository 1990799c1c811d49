import pytest

from panelcast.operators.joins import BROADCAST_ROWS_SETTING
from tests.support import settings


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast lookups so that joins use the same plan as on a large corpus."""
    with settings(spark, {BROADCAST_ROWS_SETTING: "-1"}):
        yield
