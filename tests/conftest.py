from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tests.support import sample_data_dir, session_settings
from tillwise.runtime.session import local_session
from tillwise.sources.outputs import OutputFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    checkpoint_dir = tmp_path_factory.mktemp("checkpoints")
    session = local_session(
        memory="4g", settings={"spark.checkpoint.dir": str(checkpoint_dir)}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def uncoalesced(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder.at(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return shops.write_shop_tables(
        tmp_path_factory.mktemp("awkward"), **shops.make_edge_case_tables()
    )
