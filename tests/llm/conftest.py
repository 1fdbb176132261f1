import pytest

from tests.support import setting


@pytest.fixture
def separate_tasks(spark):
    """Disable AQE partition coalescing so small shuffles run as multiple tasks, like large ones."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
