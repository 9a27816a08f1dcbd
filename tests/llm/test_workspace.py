import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa

from tillbook.llm.workspace import (
    STEP_SETTINGS,
    with_small_batches,
    release_finished_plans,
    stored,
)

# Blocks this small share allocator pages. Keeping a few allocated fragments the freed memory.
BLOCK_BYTES = 100_000
BLOCKS = 4000
KEPT_STRIDE = 40


def get_resident_bytes(pid: int) -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1])
        * 1024
    )


def test_concurrent_steps_leave_session_config_unchanged(spark):
    original_conf = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    with ThreadPoolExecutor(4) as pool:
        counts = list(
            pool.map(lambda size: stored(spark.range(size)).count(), range(12))
        )
    assert counts == list(range(12))
    for name, value in STEP_SETTINGS.items():
        assert spark.conf.get(name) == original_conf[name] != value


def test_limits_arrow_batch_size_without_changing_session_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('a', 100000 + int(id))"
    )
    batch_sizes_df = texts_df.mapInArrow(get_batch_sizes, "bytes bigint")
    for result_df in (with_small_batches(batch_sizes_df), stored(batch_sizes_df)):
        assert max(result_df.collect()).bytes < 7_000_000
    assert max(batch_sizes_df.collect()).bytes > 20_000_000


def test_step_returns_freed_jvm_off_heap_memory_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    pid = spark._jvm.java.lang.ProcessHandle.current().pid()
    stored(spark.range(1))
    blocks = [allocate(BLOCK_BYTES) for _ in range(BLOCKS)]
    for block in blocks:
        fill(block, 1, BLOCK_BYTES)
    retained_blocks = blocks[::KEPT_STRIDE]
    for block in set(blocks) - set(retained_blocks):
        free(block)

    rss_before = get_resident_bytes(pid)
    stored(spark.range(1))
    released_bytes = rss_before - get_resident_bytes(pid)
    for block in retained_blocks:
        free(block)
    assert released_bytes > BLOCKS * BLOCK_BYTES / 2


def test_releasing_plans_returns_freed_python_memory_to_os(spark):
    blocks = [b"x" * BLOCK_BYTES for _ in range(BLOCKS)]
    blocks[:] = blocks[::KEPT_STRIDE]
    rss_before = get_resident_bytes(os.getpid())
    release_finished_plans(spark)
    assert rss_before - get_resident_bytes(os.getpid()) > BLOCKS * BLOCK_BYTES / 2
