"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this encoding has statistics that support timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs hundreds of distinct stages; the default of 100 would cause repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream has its own session, and isolated sessions don't share compiled stages.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone a session and enable aggregate pushdown, so row counts come from Parquet footers.

    Only the V2 Parquet reader supports this, and it lacks the ``_metadata`` column that loads need.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``job`` for each item in a thread pool, so small Spark jobs don't leave the cluster idle.

    Every job inherits the caller's job group and tags. The first failure is raised after all
    jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
