"""Shared pytest fixtures: the Spark session, input directories and execution helpers."""

import os
import uuid
from functools import partial

import pytest

from downrange.runtime import build_session, session_setting
from tests.support import handmade


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Use a zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Anchorage",
    }
    session = build_session("downrange tests", **settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def handmade_dir(spark, tmp_path_factory) -> str:
    table_dir = tmp_path_factory.mktemp("handmade")
    for name, rows in handmade.tables().items():
        handmade.write_table(table_dir, name, rows)
    return str(table_dir)


@pytest.fixture(scope="session", params=["sample", "handmade"])
def data_dir(request) -> str:
    """Parametrize a test over the sample tables and a small handwritten edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides one session config value."""
    return partial(session_setting, spark)


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins, so joins are planned as if both sides were large."""
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def range_bytes(setting):
    """Return a context manager that sets the maximum file split size in bytes."""
    return lambda n_bytes: setting("spark.sql.files.maxPartitionBytes", str(n_bytes))


@pytest.fixture
def jobs_of(spark):
    """Return a function that runs an action and lists each Spark job's final-stage task count."""
    context = spark.sparkContext

    def get_task_counts(action) -> list[int]:
        context.setLocalProperty("spark.jobGroup.id", group := uuid.uuid4().hex)
        try:
            action()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty()
        status = context.statusTracker()
        stages = (
            max(status.getJobInfo(job).stageIds)
            for job in status.getJobIdsForGroup(group)
        )
        return [
            info.numTasks if (info := status.getStageInfo(stage)) else 0
            for stage in stages
        ]

    return get_task_counts


@pytest.fixture
def shuffled_rows(spark):
    """Return a function that runs an action and lists the row count of each shuffle write."""
    context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_counts(action) -> list[int]:
        first_job = context.dagScheduler().numTotalJobs()
        action()
        context.listenerBus().waitUntilEmpty()
        status = spark.sparkContext.statusTracker()
        jobs = map(
            status.getJobInfo, range(first_job, context.dagScheduler().numTotalJobs())
        )
        stages = sorted({stage for job in jobs for stage in job.stageIds})
        attempts = map(context.statusStore().lastStageAttempt, stages)
        return [
            n_rows for attempt in attempts if (n_rows := attempt.shuffleWriteRecords())
        ]

    return get_shuffle_write_counts


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lose_executor(spark):
    """Return a function that simulates executor loss by dropping cached and shuffle data."""

    def simulate_executor_loss():
        context = spark.sparkContext._jsc
        spark_env = context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    return simulate_executor_loss
