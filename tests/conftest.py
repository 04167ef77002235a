import os
import uuid

import pytest

from starmart.session import build_session
from starmart.sources.database import open_database
from tests.awkward_shop import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.log.level": "ERROR",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    }
    session = build_session("local[4,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop():
    """Return the path to the smallest generated dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_shop():
    """Return the path to a generated dataset with enough history for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    """Write a small dataset consisting mostly of edge cases and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(params=["file", "parquet", "jdbc"])
def database(request, spark, tmp_path):
    if request.param != "jdbc":
        return open_database(
            str(tmp_path / ("shop.db" if request.param == "file" else "shop"))
        )
    # Derby is bundled with Spark and runs embedded in its JVM.
    java_system = spark.sparkContext._jvm.java.lang.System
    java_system.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    return open_database(f"jdbc:derby:memory:shop{uuid.uuid4().hex};create=true")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and auto broadcast joins so small inputs run like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
