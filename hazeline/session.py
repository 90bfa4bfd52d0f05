"""Spark session defaults and size limits read from the session configuration."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ConfigLimit:
    """A size limit that can be overridden in the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with more rows than this is split across multiple tasks.
GROUP_ROWS = ConfigLimit("spark.hazeline.groupRows", 50_000)
# Target rows per partition in a large shuffle, to bound memory use per task.
TASK_ROWS = ConfigLimit("spark.hazeline.taskRows", 250_000)
# Maximum on-disk size, in bytes, of a table that is broadcast in a join.
BROADCAST_BYTES = ConfigLimit("spark.hazeline.broadcastBytes", 8 * 2**20)
# Maximum rows in a tree node for a single task to build its subtree. Does not affect the trees.
TREE_NODE_ROWS = ConfigLimit("spark.hazeline.treeNodeRows", 131_072)
# Maximum training points per task in a nearest-neighbour search.
NEIGHBOR_REGION_ROWS = ConfigLimit("spark.hazeline.neighborRegionRows", 8_192)
# Approximate maximum rows per micro-batch when replaying a stored table as a stream.
REPLAY_BATCH_ROWS = ConfigLimit("spark.hazeline.replayBatchRows", 1_000_000_000)
# Maximum bytes of input files per micro-batch, unless a single file exceeds the limit.
STREAM_BATCH_BYTES = ConfigLimit("spark.hazeline.streamBatchBytes", 16 * 2**30)


def build_session(
    app_name: str = "hazeline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULTS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, one thread per item, to keep executors busy."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
