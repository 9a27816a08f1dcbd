"""Intermediate tables for operators that shuffle roughly the whole corpus at each step."""

import ctypes
import gc
import platform
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import partial, wraps
from threading import Lock

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.session import clone_session
from tillbook.storage.scratch import ScratchSpace

# Send texts to Python in small batches: the JVM and Python both retain their peak batch memory.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}

# Each step also cleans up its shuffle files when it finishes.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_BATCH_SETTINGS,
}

_operator_scratch: ContextVar[ScratchSpace | None] = ContextVar(
    "operator_scratch", default=None
)

# Per-session stack of the settings saved by running steps; the first entry holds the originals.
_saved_settings: dict[SparkSession, list[dict[str, str]]] = {}
_settings_lock = Lock()


def _apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `STEP_SETTINGS`. The last concurrent step to exit restores the originals."""
    with _settings_lock:
        settings_stack = _saved_settings.setdefault(spark, [])
        settings_stack.append({name: spark.conf.get(name) for name in STEP_SETTINGS})
        _apply_settings(spark, STEP_SETTINGS)
    try:
        yield
    finally:
        with _settings_lock:
            _apply_settings(spark, settings_stack.pop())
            if not settings_stack:
                del _saved_settings[spark]


def _trim_jvm_native_heap(spark: SparkSession) -> None:
    """Run the equivalent of `jcmd System.trim_native_heap`, if the JVM supports it."""
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # The MBean server's class is private to the JDK, so Py4J must call it through its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, arguments)


def _release_native_memory(spark: SparkSession) -> None:
    """Return memory freed by the driver's Python and JVM processes to the operating system.

    The C allocator retains the memory each thread frees. No heap limit covers it, and it
    accumulates over the hundreds of queries in a long-running application.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
    _trim_jvm_native_heap(spark)


def _materialize_in_scratch(scratch: ScratchSpace | None, rows: DataFrame) -> DataFrame:
    with step_settings(rows.sparkSession):
        materialized_df = (scratch or ScratchSpace(rows.sparkSession)).materialize(rows)
    _release_native_memory(rows.sparkSession)
    return materialized_df


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` by writing them to the shared checkpoint directory and reading them back.

    The step's shuffle files are no longer needed afterwards and are cleaned up immediately, so
    executor disks only hold one step's shuffle data at a time.
    """
    return _materialize_in_scratch(_operator_scratch.get(), rows)


@contextmanager
def removing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the intermediate tables that `stored` wrote inside the block.

    Yields a function for materializing tables that must outlive the block.
    """
    materialize_result = partial(_materialize_in_scratch, _operator_scratch.get())
    scratch = ScratchSpace(spark)
    reset_token = _operator_scratch.set(scratch)
    try:
        yield materialize_result
    finally:
        _operator_scratch.reset(reset_token)
        scratch.discard()


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        with removing_steps(rows.sparkSession) as materialize_result:
            return materialize_result(operator(rows, *args, **kwargs))

    return wrapper


def with_small_batches(rows: DataFrame) -> DataFrame:
    """Rebind `rows` to a cloned session with `SMALL_BATCH_SETTINGS`, for the caller to evaluate."""
    cloned_session = clone_session(rows.sparkSession, SMALL_BATCH_SETTINGS)
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in rows.schema
    )
    # A union uses the session of its first input, and the optimizer prunes that input as empty.
    return cloned_session.range(0).filter("false").select(*null_columns).union(rows)


def release_finished_plans(spark: SparkSession) -> None:
    """Free the broadcasts, shuffle metadata and heap memory still held by finished queries.

    Spark frees them only once their handles are garbage collected, first in Python and then in the
    JVM. By default it only forces a collection every 30 minutes.
    """
    gc.collect()
    spark._jvm.java.lang.System.gc()
    _release_native_memory(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
