"""Shared fixtures for the local Spark session and the test data directories."""

import contextlib
import itertools
import threading

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from starsift import schemas
from starsift.session import build_session
from tests import awkward
from tests.support import write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # Otherwise AQE coalesces small inputs into one partition, hiding bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.ui.retainedExecutions": "200",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss during a test by repeatedly unregistering one map output of each recent shuffle."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    stop_event = threading.Event()

    def unregister_map_outputs() -> None:
        while not stop_event.wait(0.5):
            shuffle_ids = sorted(
                map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
            )
            for shuffle_id in shuffle_ids[-4:]:
                with contextlib.suppress(Py4JError, PySparkException):
                    tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)

    thread = threading.Thread(target=unregister_map_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture
def plans_run(spark):
    """Return a function that lists the physical plans Spark has executed since the test began."""
    listener_bus = spark._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    last_id = max((run.executionId() for run in list_executions()), default=-1)
    return lambda: [
        run.physicalPlanDescription()
        for run in list_executions()
        if run.executionId() > last_id
    ]


@pytest.fixture
def frame(spark, tmp_path):
    """Return a factory that builds a DataFrame from rows, backed by Parquet like production input."""
    file_ids = itertools.count()

    def build(schema, rows):
        return spark.read.schema(schema).parquet(
            write_rows(tmp_path / f"input-{next(file_ids)}.parquet", schema, rows)
        )

    return build


@pytest.fixture
def texts(frame):
    """Return a factory that builds raw reviews for one bank from texts, with ``ingest_seq`` starting at 0."""

    def build(reviews, bank="Alder Bank"):
        rows = [
            {"ingest_seq": seq, "review": review, "bank": bank}
            for seq, review in enumerate(reviews)
        ]
        return frame(schemas.RAW, rows)

    return build


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_data_dir(tmp_path_factory.mktemp("empty"))
