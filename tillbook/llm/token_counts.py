"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with an end-of-document id after each document.
Files are split into blocks that tasks scan independently. A document may span many blocks, so a
prefix scan over the block summaries gives each block the number of preceding documents and the
last preceding document boundary.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    concat,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    raise_error,
    sequence,
    size,
    when,
)

from tillbook.functions.columns import fill_null
from tillbook.llm.workspace import stored
from tillbook.operators.running import with_running_aggregates

BLOCK_TOKENS = 1 << 22
BLOCKS_PER_TASK = 16

# Blocks per window partition in the prefix scan; only their totals are combined across the file.
BLOCKS_PER_BAND = 4096

SEARCHED = "file string, block bigint, ends array<bigint>, unterminated_end bigint"


def _read_block(file: str, first: int, count: int, dtype: np.dtype) -> np.ndarray:
    filesystem, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
    with filesystem.open_input_file(path) as stream:
        data = stream.read_at(count * dtype.itemsize, first * dtype.itemsize)
    return np.frombuffer(data, dtype, count)


def _find_document_ends(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Find the document end offsets in each block. End of file also ends the last document."""
    for batch in batches:
        for file, file_tokens, block in zip(*batch.to_pydict().values()):
            block_start = block * block_tokens
            token_ids = _read_block(
                file, block_start, min(block_tokens, file_tokens - block_start), dtype
            )
            ends = block_start + np.flatnonzero(token_ids == separator)
            is_unterminated = (
                block_start + len(token_ids) == file_tokens
                and token_ids[-1] != separator
            )
            yield pa.record_batch(
                {
                    "file": [file],
                    "block": [block],
                    "ends": pa.array(
                        [np.append(ends, file_tokens) if is_unterminated else ends]
                    ),
                    "unterminated_end": pa.array(
                        [file_tokens if is_unterminated else None], pa.int64()
                    ),
                }
            )


def _plan_file_blocks(
    spark: SparkSession, path: str, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return one row per file block, repartitioned across tasks, without reading file contents."""
    is_aligned = col("length") % dtype.itemsize == 0
    error_message = concat(
        "path", lit(f" doesn't hold whole ids of {dtype.itemsize} bytes")
    )
    file_tokens = when(is_aligned, expr(f"length div {dtype.itemsize}")).otherwise(
        raise_error(error_message)
    )
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .filter(col("length") > 0)
        .select(col("_metadata.file_path").alias("file"), file_tokens.alias("tokens"))
    )
    last_block = expr(f"(tokens - 1) div {block_tokens}")
    blocks = stored(files.withColumn("block", explode(sequence(lit(0), last_block))))
    num_tasks = math.ceil(blocks.count() / BLOCKS_PER_TASK)
    return blocks.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism), "file", "block"
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    end_of_document: int,
    *,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the token files at `path` (a file, directory or glob).

    Each row has the document's `file`, its `position` among that file's documents, the `offset` of
    its first token, `n_tokens` excluding the separator, and whether a separator `terminated` it.
    `dtype` is the NumPy dtype of a token id. The files must be on a filesystem that Arrow supports:
    a shared mount, HDFS, S3, GCS or Azure.

    Two consecutive separators delimit a document of 0 tokens. Tokens after the last separator form
    an unterminated document; documents never span files. A document may span any number of blocks,
    and duplicate documents are counted separately. Empty files and directories produce no rows. A
    file whose size is not a multiple of the token id width raises an error.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= end_of_document <= np.iinfo(token_dtype).max:
        raise ValueError(f"{end_of_document} is no id of type {dtype}")
    find_ends = partial(
        _find_document_ends,
        separator=end_of_document,
        dtype=token_dtype,
        block_tokens=block_tokens,
    )
    block_summaries = stored(
        _plan_file_blocks(spark, path, token_dtype, block_tokens).mapInArrow(
            find_ends, SEARCHED
        )
    )

    # Shift each summary to the next block so the running aggregates exclude the current block.
    prefix_aggregates = with_running_aggregates(
        block_summaries.select("file", (col("block") + 1).alias("block"), "ends"),
        ["file"],
        floor(col("block") / BLOCKS_PER_BAND),
        ["block"],
        documents_before=(F.sum, size("ends").cast("bigint")),
        end_before=(F.max, array_max("ends")),
    ).select("file", "block", "documents_before", "end_before")
    previous_ends = concat(array(fill_null("end_before", -1)), "ends")
    spans = arrays_zip(
        F.slice(previous_ends, 1, size("ends")).alias("previous"), "ends"
    )
    end = col("span.ends")
    start = col("span.previous") + 1
    return (
        block_summaries.join(prefix_aggregates, ["file", "block"], "left")
        .select("*", posexplode(spans).alias("at", "span"))
        .select(
            "file",
            (fill_null("documents_before", 0) + col("at")).alias("position"),
            start.alias("offset"),
            (end - start).alias("n_tokens"),
            (~end.eqNullSafe(col("unterminated_end"))).alias("terminated"),
        )
    )
