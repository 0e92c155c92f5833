import os

import pytest

from layerwarden.session import build_session, override_settings
from tests import awkward_warehouse
from tests.support import FORCE_HOT_KEYS_CONF, DST_TIME_ZONE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_warehouse.write(awkward_warehouse.generate_tables(seed=1), output_dir)
    return str(output_dir)


@pytest.fixture
def hot_keys_everywhere(spark):
    with override_settings(spark, FORCE_HOT_KEYS_CONF):
        yield


@pytest.fixture
def zone_with_summer_time(spark):
    with override_settings(spark, DST_TIME_ZONE_CONF):
        yield
