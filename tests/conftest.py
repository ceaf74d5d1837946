import os
from pathlib import Path

import pytest

from tests.compare import FORCE_SHUFFLE_SETTINGS
from tests.messy_shop import write_messy_shop
from tests.sessions import shared_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return shared_session(tmp_path_factory.getbasetemp())


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> Path:
    return write_messy_shop(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterward."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    settings(FORCE_SHUFFLE_SETTINGS)
