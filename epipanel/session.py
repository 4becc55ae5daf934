"""Spark session utilities and shared storage for intermediate job results."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epipanel.errors import EpipanelError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TASK_ROWS_SETTING = "spark.epipanel.taskRows"
DEFAULT_TASK_ROWS = 200_000
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session for the CLI. The jobs themselves can run on any session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        # Recording the call site of every column expression slows down query plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("epipanel")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory and then, in local mode only, to a temporary
    directory. Also sets the context's checkpoint directory if it is unset.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise EpipanelError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="epipanel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/epipanel/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    first_action, *other_actions = actions
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with at least one partition per core."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def partition_count_for_rows(spark: SparkSession, row_count: float) -> int:
    """Return the partition count that meets the rows-per-task target, with at least one per core.

    Adaptive query execution sizes partitions by compressed bytes. Daily series compress so well
    that one task can get millions of rows, which each sort and aggregation then holds in memory.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


def repartition_across_cores(frame: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``frame`` across all cores by ``keys``, or by all columns if none are given.

    Intended for rows that are small but expensive to process. Adaptive query execution sizes
    partitions by bytes and would coalesce such rows into a few tasks.
    """
    return frame.repartition(
        get_shuffle_parallelism(frame.sparkSession), *(keys or frame.columns)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
