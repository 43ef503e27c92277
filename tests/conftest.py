from __future__ import annotations

import pytest

from rostersync.session import build_session
from tests.awkward import generate_edge_case_site
from tests.clinic import CLINIC_SITE
from tests.support import install_write_spy, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    # The tests run thousands of tiny stages, so the JVM's optimizing compiler is not worth its overhead.
    jvm_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn400m -Dderby.system.home={spark_dir}"
    conf = {
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": jvm_options,
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", conf)
    session.sparkContext.setLogLevel("OFF")
    with pytest.MonkeyPatch.context() as monkeypatch:
        install_write_spy(monkeypatch)
        yield session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_site(seed=1)
    )


@pytest.fixture(scope="session")
def clinic_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("clinic"), CLINIC_SITE)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
