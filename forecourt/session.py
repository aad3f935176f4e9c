"""Spark session configuration tuned for these jobs.

Every function in the library also works with a caller-provided session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_HEAP_MB_PER_OPEN_FILE = 16
_MAX_OPEN_FILES = 128

_SETTINGS = {
    # Adaptive query execution (AQE) sizes the output files and splits skewed shuffle partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The iterative and streaming jobs reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unbounded streaming state, such as deduplication state, must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def _build_local_config(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        SHUFFLE_SETTING: str(cores),
        # Batch jobs favor throughput over short GC pauses, and the code generated for a wide
        # table exceeds the JVM's default JIT size limit. The huge pages flag is Linux-only.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:-DontCompileHugeMethods -XX:ReservedCodeCacheSize=512m "
            "-XX:MetaspaceSize=256m -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        ),
        # Price rows compress about 20x, so the default minimums of 4 MB per scan task and
        # 1 MB per shuffle task would leave most cores idle on a small table.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where AQE does not apply, such as for streaming state.

    Uses the session's setting, capped at the number of cores in local mode.
    """
    num_partitions = int(spark.conf.get(SHUFFLE_SETTING))
    context = spark.sparkContext
    return (
        min(num_partitions, context.defaultParallelism)
        if context.master.startswith("local")
        else num_partitions
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of bytes per file scan partition."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _get_task_heap_mb(spark: SparkSession) -> int:
    """Return the heap available per concurrent task, in MB."""
    context = spark._jsc.sc()
    if context.isLocal():
        total_heap_mb = spark._jvm.java.lang.Runtime.getRuntime().maxMemory() // 2**20
    else:
        num_executors = max(1, len(context.statusTracker().getExecutorInfos()) - 1)
        total_heap_mb = num_executors * context.getConf().getSizeAsMb(
            "spark.executor.memory", "1g"
        )
    return total_heap_mb // context.defaultParallelism()


@contextmanager
def concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep a writer open per output partition, avoiding a sort and spill.

    Spark falls back to sorting the remaining rows when a task has more partitions than its memory
    allows writers for. A limit already set on the session is respected.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is not None:
        yield
        return
    max_writers = min(
        _get_task_heap_mb(spark) // _HEAP_MB_PER_OPEN_FILE, _MAX_OPEN_FILES
    )
    spark.conf.set(OPEN_FILES_SETTING, str(max_writers))
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session on `local_cores` cores, or use the spark-submit master if None."""
    local_config = _build_local_config(local_cores) if local_cores else {}
    merged_config = {**_SETTINGS, **local_config, **(settings or {})}
    return (
        SparkSession.builder.appName("forecourt")
        .config(map=merged_config)
        .getOrCreate()
    )
