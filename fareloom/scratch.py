"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from fareloom.sources.filesystem import resolve_hadoop_path

# Step directories created in the innermost ``temporary_steps`` block, or None outside of one.
_tracked_step_dirs: ContextVar[list[str] | None] = ContextVar("own_steps", default=None)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fareloom-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this application under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/fareloom-{app_id}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch directory for a one-off run."""
    return out_dir.rstrip("/") if out_dir else new_scratch_dir(spark, "run")


def new_step_dir(spark: SparkSession) -> str:
    """Return a unique directory path for an intermediate result."""
    path = new_scratch_dir(spark, "step")
    if (step_dirs := _tracked_step_dirs.get()) is not None:
        step_dirs.append(path)
    return path


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the step directories created inside the block.

    DataFrames built in the block may read from them, so write any results you need before exiting.
    """
    step_dirs: list[str] = []
    token = _tracked_step_dirs.set(step_dirs)
    try:
        yield
    finally:
        _tracked_step_dirs.reset(token)
        _remove_step_dirs(spark, step_dirs)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure Spark to delete shuffle files as soon as each write in the block completes.

    Otherwise they stay on executor disks until garbage collection triggers their cleanup.
    """
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python workers to about 4 MB for jobs run in the block.

    The JVM and Python each hold several off-heap copies of a batch, and the default limit is 64 MB.
    """
    return _override_conf(spark, _ARROW_BATCH_BYTES_CONF, "4000000")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to shared storage and read them back.

    Like ``checkpoint()``, this truncates lineage and survives executor loss. Using Parquet also
    provides accurate size statistics for join planning and allows column pruning.
    """
    return _write_and_reload(rows, new_step_dir(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the aggregates in ``metrics`` during the same pass."""
    return _write_with_metrics(rows, new_step_dir(rows.sparkSession), metrics)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them during the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=count(lit(1)))
    return materialized_df, metrics["n_rows"]


class IterationState:
    """Materializes each iteration's state, then deletes the previous one."""

    def __init__(self) -> None:
        self._made: list[str] = []

    def advance(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``materialize_with_metrics``, but the previously returned state becomes unreadable."""
        path = new_step_dir(rows.sparkSession)
        result = _write_with_metrics(rows, path, metrics)
        _remove_step_dirs(rows.sparkSession, self._made)
        self._made = [path]
        return result


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_with_metrics(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    if not metrics:
        return _write_and_reload(rows, path), {}
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        _write_and_reload(rows.observe(observation, *metric_exprs), path),
        observation.get,
    )


def _remove_step_dirs(spark: SparkSession, step_dirs: list[str]) -> None:
    """Delete directories allocated by ``new_step_dir`` during this run."""
    for path in step_dirs:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
