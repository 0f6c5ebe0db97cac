"""Compact binary token files that store ids as Stream VByte-encoded corpus frequency ranks.

A directory holds the Parquet table ``ranks`` (rank, token_id, count), ``tokens-NNNNN.svb`` files
and, written last, the Parquet table ``manifest`` (part, file, n_documents, n_tokens, start).

Each file is a sequence of blocks. All integers are little-endian:

=========  ==================================================================
header     ``SVB1``, then the document, token and data byte counts (u64)
documents  for each: ``doc_id`` (i64), token count (u64), 1 if the id is null
control    one byte for every four tokens
data       one to four bytes for each token's rank
=========  ==================================================================
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from bindery.llm.arrays import lengths_to_offsets, pack, unpack
from bindery.llm.stream_vbyte import decode, encode
from bindery.llm.texts import Columns, chunk_batches, map_chunks, apply_text_udf
from bindery.llm.tokenizing import TextEncoder
from bindery.operators.running import with_exclusive_running_total
from bindery.scratch import resolve_hadoop_path, materialize, staged

_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4sQQQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u8"), ("unnamed", "?")])


def write_token_files(
    documents: DataFrame,
    directory: str,
    tokenizer_path: str,
    *,
    end_id: int,
    tokens_per_file: int = 1 << 26,
) -> None:
    """Tokenize every text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    An empty or null text encodes to just the end id. Null document ids sort first. Rows with the
    same ``doc_id`` are all written, ordered by a hash of their tokens. Ties in token frequency are
    broken by token id.

    ``directory`` must be new and accessible to both Spark and ``pyarrow.fs`` on every executor.
    Each file is renamed into place only once complete, and a retried task writes the same bytes.
    """
    spark = documents.sparkSession
    encoder = TextEncoder(tokenizer_path)
    n_ids = max(encoder.n_ids, end_id + 1)
    id_type = np.min_scalar_type(n_ids - 1)
    with staged(
        _tokenize_documents(documents, encoder, end_id, id_type), "tokens"
    ) as tokenized:
        counts = _count_tokens(tokenized, n_ids, id_type)
        rank_to_id = np.argsort(-counts, kind="stable")
        table = pa.table(
            {
                "rank": np.arange(n_ids),
                "token_id": rank_to_id,
                "count": counts[rank_to_id],
            }
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{directory}/ranks")

        n_files = math.ceil(counts.sum() / tokens_per_file)
        sort_keys = ["doc_id", xxhash64("ids"), "serial"]
        sorted_df = tokenized.repartitionByRange(
            max(n_files, spark.sparkContext.defaultParallelism), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        uri = _resolve_uri(spark, directory)
        id_to_rank = np.argsort(rank_to_id).astype(np.uint32)
        files = sorted_df.mapInArrow(
            lambda batches: _write_file(batches, uri, id_to_rank, id_type),
            "part long, file string, n_documents long, n_tokens long",
        )
        manifest = with_exclusive_running_total(
            materialize(files, "files"), "start", "n_tokens", ["part"]
        )
        manifest.write.parquet(f"{directory}/manifest")


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read back each document's ``doc_id``, ``start``, ``n_tokens``, ``ids`` and ``file``.

    ``start`` is the document's global token offset, and ``ids`` are the original tokenizer ids.
    """

    def to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int64))

    return _read_folder(spark, directory, "ids", "array<long>", to_list_array)


def verify_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Like ``read_token_files``, but return the CRC-32 of the ids as little-endian uint32."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids[a:b]) for a, b in pairwise(offsets)], pa.int64()
        )

    return _read_folder(spark, directory, "ids_crc32", "long", compute_checksums)


def _tokenize_documents(
    documents: DataFrame, encoder: TextEncoder, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize documents, adding a unique ``serial`` so identical rows can span partitions."""

    def encode_texts(texts: pa.Array) -> Columns:
        ids, offsets = encoder.encode(texts)
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        return {"ids": pack(terminated_ids, offsets + np.arange(len(offsets)))}

    return documents.select(
        col("doc_id").cast("long"),
        apply_text_udf(encode_texts, "ids binary")["ids"].alias("ids"),
        monotonically_increasing_id().alias("serial"),
    )


def _count_tokens(tokenized: DataFrame, n_ids: int, id_type: np.dtype) -> np.ndarray:
    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        counts = np.bincount(unpack(chunk["ids"], id_type)[0])
        return {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_chunks(
        tokenized.select("ids"), count_chunk, "token_id long, n long", sized_by="ids"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ids, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _resolve_uri(spark: SparkSession, directory: str) -> str:
    """Resolve a Spark path to a fully qualified URI that ``pyarrow.fs`` accepts."""
    filesystem, path = resolve_hadoop_path(spark, directory)
    return (
        filesystem.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    id_to_rank: np.ndarray,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    filesystem, directory = FileSystem.from_uri(uri)
    name = f"tokens-{task.partitionId():05d}.svb"
    temp_path = f"{directory}/.{name}.{task.taskAttemptId()}"
    entry = {"part": task.partitionId(), "file": name, "n_documents": 0, "n_tokens": 0}
    with filesystem.open_output_stream(temp_path) as file:
        for block in chunk_batches(batches, "ids", 1 << 20):
            ids, offsets = unpack(block["ids"], id_type)
            control, data = encode(id_to_rank[ids])
            doc_ids = block["doc_id"]
            columns = [doc_ids.fill_null(0), np.diff(offsets), doc_ids.is_null()]
            file.write(
                struct.pack(_HEADER_FORMAT, _MAGIC, len(block), len(ids), len(data))
            )
            for section in (np.rec.fromarrays(columns, _DOCUMENT_DTYPE), control, data):
                file.write(section.tobytes())
            entry["n_documents"] += len(block)
            entry["n_tokens"] += len(ids)
    filesystem.move(temp_path, f"{directory}/{name}")
    yield pa.RecordBatch.from_pylist([entry])


def _read_folder(
    spark: SparkSession,
    directory: str,
    column: str,
    data_type: str,
    convert_ids: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    """Decode each file in the manifest in its own task, applying ``convert_ids`` to each block."""
    rank_table = spark.read.parquet(f"{directory}/ranks").toArrow().sort_by("rank")
    uri = _resolve_uri(spark, directory)
    rank_to_id = rank_table["token_id"].to_numpy().astype("<u4")

    def read_file(file: str, start: int, n_tokens: int) -> Iterator[pa.RecordBatch]:
        end = start + n_tokens
        for doc_ids, offsets, ranks in _read_blocks(uri, file):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    column: convert_ids(rank_to_id[ranks], offsets),
                    "file": pa.repeat(file, len(doc_ids)),
                }
            )
            start += len(ranks)
        if start != end:
            raise ValueError(
                f"{file} does not hold the {n_tokens} tokens that the manifest lists."
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry["file"], entry["start"], entry["n_tokens"])

    manifest = spark.read.parquet(f"{directory}/manifest")
    return manifest.repartitionByRange(max(manifest.count(), 1), "part").mapInArrow(
        read_partition,
        f"doc_id long, start long, n_tokens long, {column} {data_type}, file string",
    )


def _read_blocks(
    uri: str, name: str
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, offsets and token ranks of each block."""
    filesystem, directory = FileSystem.from_uri(uri)
    with filesystem.open_input_stream(f"{directory}/{name}") as file:
        while header := file.read(struct.calcsize(_HEADER_FORMAT)):
            magic, n_documents, n_tokens, n_bytes = struct.unpack(
                _HEADER_FORMAT, header
            )
            if magic != _MAGIC:
                raise ValueError(f"{name} is not a token file.")
            documents = _read_array(file, _DOCUMENT_DTYPE, n_documents)
            doc_ids = pa.array(
                documents["doc_id"].copy(), mask=documents["unnamed"].copy()
            )
            control = _read_array(file, np.uint8, (n_tokens + 3) // 4)
            ranks = decode(control, _read_array(file, np.uint8, n_bytes), n_tokens)
            yield doc_ids, lengths_to_offsets(documents["n_tokens"]), ranks


def _read_array(file: pa.NativeFile, dtype: np.dtype, count: int) -> np.ndarray:
    return np.frombuffer(file.read(count * np.dtype(dtype).itemsize), dtype, count)
