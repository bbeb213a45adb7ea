import json
import os
import pickle
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fanpulse import workspace
from fanpulse.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import TaskMetrics

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
sys.modules["fanpulse"] = None
for code in pickle.load(sys.stdin.buffer):
    pickle.loads(code)
"""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # Use a zone with daylight saving time, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""

    def create_df(schema, rows):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [dict(zip(schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def cluster_mount(spark, monkeypatch):
    """Simulate a new run on a cluster and return the mounted directory shared by its nodes."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(workspace, "_run_folders", {})
    return Path(spark.conf.get("spark.checkpoint.dir"))


@pytest.fixture
def cluster_warehouse(spark, cluster_mount, monkeypatch):
    """Simulate a new run on a cluster with no checkpoint directory and return its warehouse path."""
    original_get = spark.conf.get

    def get_without_checkpoint_dir(key, *args, **kwargs):
        return (
            None
            if key == "spark.checkpoint.dir"
            else original_get(key, *args, **kwargs)
        )

    monkeypatch.setattr(spark.conf, "get", get_without_checkpoint_dir)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    return Path(original_get("spark.sql.warehouse.dir").removeprefix("file:"))


@pytest.fixture
def on_a_bare_cluster(spark, cluster_warehouse, monkeypatch):
    """Run a query with no checkpoint directory and check that its task closures unpickle without this package."""
    pickled_closures = []
    original_dumps = CloudPickleSerializer.dumps

    def recording_dumps(serializer, obj):
        pickled = original_dumps(serializer, obj)
        # Large closures are pickled and then broadcast. Skip the second call, which only pickles the broadcast handle.
        if not isinstance(obj, Broadcast):
            pickled_closures.append(pickled)
        return pickled

    def run_query(query, data_dir):
        result = query(spark, data_dir)
        command = [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT]
        worker = subprocess.run(
            command,
            input=pickle.dumps(pickled_closures),
            capture_output=True,
            timeout=120,
        )
        assert worker.returncode == 0, worker.stderr.decode()
        return result

    monkeypatch.setattr(CloudPickleSerializer, "dumps", recording_dumps)
    return run_query


@pytest.fixture
def work_of(spark, tmp_path_factory):
    """Run an action with a dedicated event log and return its per-task metrics."""

    def collect_task_metrics(action):
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path_factory.mktemp("events")
        conf = context.getConf()
        conf.set("spark.eventLog.compress", "false").set(
            "spark.eventLog.rolling.enabled", "false"
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "test",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
            context.hadoopConfiguration(),
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "test").read_text().splitlines())
        return TaskMetrics(
            [event["Task Metrics"] for event in events if "Task Metrics" in event]
        )

    return collect_task_metrics


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)
