import pytest

from reelmart.warehouse import Warehouse
from tests.support import CLUSTER_LIKE_CONF, new_session, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def cluster_like(spark):
    return new_session(spark, CLUSTER_LIKE_CONF)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
