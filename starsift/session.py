"""SparkSession setup for the CLI."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Lookup joins rely on adaptive query execution to split skewed keys across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs checkpoint after every step, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Sketches for a few thousand groups fit in memory; by default Spark falls back to
    # sort-based aggregation above 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}

_PACKAGE_DIR = Path(__file__).resolve().parent
_apps_with_package: set[str] = set()


def build_session(
    app_name: str = "starsift", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``conf``.

    Master, memory and shuffle partitions are left to ``spark-submit``. Results don't depend on
    any of these settings, so the library also works with an existing session.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return builder.getOrCreate()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on workers in local mode. On a cluster, use ``--py-files``."""
    sc = spark.sparkContext
    is_local = sc.master.split("[")[0] == "local"
    if (
        is_local
        and _PACKAGE_DIR.is_dir()
        and sc.applicationId not in _apps_with_package
    ):
        sc.addFile(str(_PACKAGE_DIR), recursive=True)
        _apps_with_package.add(sc.applicationId)
