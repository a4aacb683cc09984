import pytest


@pytest.fixture(params=["default", "cramped"])
def session(request, spark, cramped):
    """Run a test with both the small-input and the large-input execution plan."""
    return spark if request.param == "default" else cramped
