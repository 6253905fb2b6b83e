"""Write a corpus as token id records and read them back with indexed random access.

A record folder contains `shards/` and `index/`. The shards, in file name order, hold one record per document
sorted by ascending `doc_id`. The index is a Parquet table of record locations. Each payload is the document's
token ids as little-endian unsigned integers. The index is written last, so it marks the folder as complete.

Tasks access the folder through Arrow file systems: a shared mount, HDFS, S3 or GCS.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from txnscreen.filesystem import HadoopFolder
from txnscreen.llm.bpe.vocabulary import read_tokenizer_file
from txnscreen.llm.records.framing import RecordFramer
from txnscreen.llm.records.tokenizing import CachingTokenizer
from txnscreen.llm.text.batches import (
    prepare_for_python_udf,
    iter_slices,
    iter_text_slices,
    sanitized_text,
)
from txnscreen.llm.text.words import as_lists, counts_to_offsets
from txnscreen.scratch import materialize, scratch_scope

# `start` is the global token offset. `offset` and `length` give the record's byte range within its shard.
INDEX_SCHEMA = "doc_id long, start long, n_tokens long, shard int, offset long, length long, id_bytes int"
_BYTES_PER_READ_TASK = 8 << 20


def write_records(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    max_shards: int | None = None,
) -> DataFrame:
    """Tokenize each document in full, append `end_id`, write the records and return the index.

    A null or empty text produces a record containing only `end_id`. Every row gets a record: null ids sort
    first, and duplicate ids are ordered by text hash. Columns other than `doc_id` and `text` are ignored.
    An empty input produces an empty index and no shards.

    Args:
        docs: Input documents.
        path: Output folder. Must not already contain records.
        end_id: End-of-document token id.
        tokenizer_path: Path to a byte-level BPE file in the tokenizers library format.
        max_shards: Maximum number of files to write. Defaults to the number of shuffle partitions.
    """
    spark = docs.sparkSession
    folder = HadoopFolder(docs.sparkSession, f"{path}/shards")
    if folder.exists():
        raise FileExistsError(f"{path} already holds records")
    tokenizer_json = json.dumps(read_tokenizer_file(tokenizer_path))
    per_worker = spark.sparkContext.broadcast({"settings": tokenizer_json})
    write_shard = partial(
        _write_shard,
        folder.uri,
        per_worker,
        end_id,
        _bytes_per_id(tokenizer_json, end_id),
    )
    folder.create()

    sort_keys = "doc_id", xxhash64("text")
    sorted_docs = (
        prepare_for_python_udf(
            docs.select(col("doc_id").cast("long"), sanitized_text())
        )
        .repartitionByRange(
            max_shards or int(spark.conf.get("spark.sql.shuffle.partitions")),
            *sort_keys,
        )
        .sortWithinPartitions(*sort_keys)
    )
    with scratch_scope(spark):
        local_index = materialize(sorted_docs.mapInArrow(write_shard, INDEX_SCHEMA))
        # There is only one row per shard, so the unpartitioned window and the broadcast stay small.
        preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        shard_starts = (
            local_index.groupBy("shard")
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .select(
                "shard",
                coalesce(F.sum("n_tokens").over(preceding), lit(0)).alias(
                    "shard_start"
                ),
            )
        )
        index = local_index.join(broadcast(shard_starts), "shard")
        index = index.withColumn("start", col("shard_start") + col("start"))
        index.select(local_index.columns).write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(
    index: DataFrame, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Return the given index rows with their `token_ids`. A corrupt record fails the job.

    Without a seed, each task reads shard byte ranges sequentially. With a seed, rows are returned in a random
    order determined only by the seed. In both cases only index rows are shuffled, never the token ids.
    """
    spark = index.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = index.select(read_index(spark, path).columns)
    if shuffle_seed is None:
        sort_keys = "shard", "offset"
        df = df.repartitionByRange(
            n_partitions, "shard", expr(f"offset div {_BYTES_PER_READ_TASK}")
        )
    else:
        sort_keys = xxhash64(lit(shuffle_seed), "start"), "start"
        df = df.repartitionByRange(n_partitions, *sort_keys)
    folder_uri = HadoopFolder(spark, f"{path}/shards").uri

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _read_sequences(folder_uri, batches)

    location = struct("shard", "offset", "length", "id_bytes")
    return df.sortWithinPartitions(*sort_keys).withColumn(
        "token_ids", arrow_udf(read, "array<int>")(location)
    )


def _bytes_per_id(tokenizer_json: str, end_id: int) -> int:
    if not 0 <= end_id < 2**31:
        raise ValueError(f"The end id {end_id} is not a token id")
    return (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else 4
    )


def _shard_name(shard: int) -> str:
    return f"tokens-{shard:07d}.tfrecord"


def _get_worker_tokenizer(per_worker: Broadcast) -> CachingTokenizer:
    """Return this Python worker's tokenizer, stored in the broadcast value to reuse its cache across tasks."""
    worker_state = per_worker.value
    if "tokenizer" not in worker_state:
        worker_state["tokenizer"] = CachingTokenizer(
            Tokenizer.from_str(worker_state["settings"])
        )
    return worker_state["tokenizer"]


def _write_shard(
    folder_uri: str,
    per_worker: Broadcast,
    end_id: int,
    id_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one shard on an executor and yield its index rows, with `start` relative to the shard.

    Each task attempt writes to its own hidden temporary file. The output is deterministic, so it does not
    matter which attempt's file is renamed to the final path.
    """
    chunks = iter_text_slices(batches)
    if (chunk := next(chunks, None)) is None:
        return
    task = TaskContext.get()
    tokenizer = _get_worker_tokenizer(per_worker)
    framer = RecordFramer()
    filesystem, folder = FileSystem.from_uri(folder_uri)
    shard, start, offset = task.partitionId(), 0, 0
    temp_path = f"{folder}/.{_shard_name(shard)}.attempt-{task.taskAttemptId()}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        while chunk is not None:
            sequences = tokenizer.encode(chunk["text"])
            ends = sequences.offsets.to_numpy()
            ids = np.insert(
                sequences.values.to_numpy().astype(f"<u{id_bytes}"), ends[1:], end_id
            )
            starts = ends + np.arange(len(ends))
            records = framer.frame(
                [ids[first:last].tobytes() for first, last in pairwise(starts.tolist())]
            )
            file.write(b"".join(records))
            offsets = counts_to_offsets(list(map(len, records)))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "start": start + starts[:-1],
                    "n_tokens": np.diff(starts),
                    "shard": np.full(len(chunk), shard, np.int32),
                    "offset": offset + offsets[:-1],
                    "length": np.diff(offsets),
                    "id_bytes": np.full(len(chunk), id_bytes, np.int32),
                }
            )
            chunk, start, offset = (
                next(chunks, None),
                start + starts[-1],
                offset + offsets[-1],
            )
    filesystem.move(temp_path, f"{folder}/{_shard_name(shard)}")


def _read_sequences(
    folder_uri: str, batches: Iterator[pa.StructArray]
) -> Iterator[pa.ListArray]:
    """Read the token ids at the given record locations on an executor, in chunks of bounded byte size."""
    (filesystem, folder), framer = FileSystem.from_uri(folder_uri), RecordFramer()
    for batch in batches:
        for chunk in iter_slices(batch, batch.field("length")):
            locations, records = chunk.to_pylist(), []
            for shard, shard_locations in groupby(
                locations, key=lambda loc: loc["shard"]
            ):
                with filesystem.open_input_file(
                    f"{folder}/{_shard_name(shard)}"
                ) as file:
                    records += _read_byte_ranges(file, list(shard_locations))
            payloads = framer.unframe(records, locations)
            ids = [
                np.frombuffer(data, f"<u{loc['id_bytes']}")
                for data, loc in zip(payloads, locations)
            ]
            yield as_lists(
                counts_to_offsets(list(map(len, ids))),
                np.concatenate(ids).astype(np.int32),
            )


def _read_byte_ranges(file: pa.NativeFile, locations: list[dict]) -> list[bytes]:
    """Read the records at `locations`, coalescing the reads into one request if they are close together."""
    start = min(loc["offset"] for loc in locations)
    span_bytes = max(loc["offset"] + loc["length"] for loc in locations) - start
    if span_bytes > 2 * sum(loc["length"] for loc in locations):
        return [file.read_at(loc["length"], loc["offset"]) for loc in locations]
    buffer = memoryview(file.read_at(span_bytes, start))
    return [
        bytes(buffer[loc["offset"] - start :][: loc["length"]]) for loc in locations
    ]
