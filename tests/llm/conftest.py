import pytest


@pytest.fixture(params=["default", "cramped"])
def session(request, spark, cramped):
    """Run each test with both the small-input and the large-input execution plan."""
    return spark if request.param == "default" else cramped


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")
