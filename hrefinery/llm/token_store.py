"""Store a corpus as a single token ID sequence in binary shard files, with random access to any token.

``<folder>/shards`` contains the shard files and ``<folder>/index`` is their Parquet index, written last.
Shard layout (little-endian): the magic bytes ``HRTOKEN1``; the document count and the number of leading null IDs
(u64 each); all document IDs, then all document token counts (i64 each); the tokens as directly addressable codes.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hrefinery import filesystem, task_files
from hrefinery.llm import addressable_codes
from hrefinery.llm.batches import chunk_by_size, map_rows, slice_by_size
from hrefinery.llm.token_ids import ID_BYTES, ID_TYPE, map_encoded

_MAGIC = b"HRTOKEN1"
_HEADER_FORMAT = "<8sQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_SCHEMA = (
    "file_name string, part int, shard int, n_documents bigint, n_tokens bigint"
)
_TOKENS_PER_READ = 1 << 16
_POSITIONS_PER_BIN = 1 << 20
_MAX_READ_TASKS = 100_000


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token IDs in ascending ``doc_id`` order.

    Texts are shuffled once. Each task buffers one shard at a time and flushes it after the document that brings it
    to ``shard_tokens``. Null or empty text is stored as just ``end_id``. Null document IDs sort first, ties are
    broken by text, duplicate rows are preserved, and other columns are ignored. Empty input produces an empty
    store. Fails if ``folder`` already contains a store.
    """
    folder = filesystem.qualify_path(docs.sparkSession, folder)
    ranged = docs.select("doc_id", "text").repartitionByRange(
        "doc_id", F.substring("text", 1, 16)
    )
    write = partial(_write_shards, folder=folder, shard_tokens=shard_tokens)
    index = map_encoded(
        ranged.sortWithinPartitions("doc_id", "text"),
        tokenizer_path,
        end_id,
        write,
        _INDEX_SCHEMA,
    )
    index.write.parquet(f"{folder}/index")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each document, where ``start`` is its global token offset."""
    shards = _read_shard_offsets(spark, folder)
    num_partitions = min(max(1, _read_index(spark, folder).count()), _MAX_READ_TASKS)
    repartitioned = shards.select("path", "start").repartition(num_partitions)
    return map_rows(
        repartitioned,
        _read_documents,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Return ``(position, token_id)`` for each distinct in-range ``position``, reading only a few bytes per lookup."""
    bins = f"sequence(start div {_POSITIONS_PER_BIN}, (start + n_tokens - 1) div {_POSITIONS_PER_BIN})"
    shards = _read_shard_offsets(positions.sparkSession, folder).withColumn(
        "bin", F.explode(F.expr(bins))
    )
    binned_positions = positions.selectExpr(
        "position", f"position div {_POSITIONS_PER_BIN} AS bin"
    ).distinct()
    matched = binned_positions.join(shards, "bin").filter(
        "position >= start AND position < start + n_tokens"
    )
    requests = matched.select("path", "start", "position").sortWithinPartitions(
        "position"
    )
    return map_rows(requests, _read_tokens, "position bigint, token_id bigint")


class Shard:
    """Reader for an open shard file. Use ``codes.read(position, count)`` for random access to its tokens."""

    def __init__(self, file: pa.NativeFile):
        magic, self._count, self._unnamed = struct.unpack(
            _HEADER_FORMAT, file.read_at(_HEADER_BYTES, 0)
        )
        if magic != _MAGIC:
            raise ValueError("not a shard of token ids")
        self._file = file
        self.codes = addressable_codes.AddressableCodes(
            file.read_at, _HEADER_BYTES + 16 * self._count
        )

    def documents(self) -> tuple[list[int | None], np.ndarray]:
        """Return the document IDs and their token counts."""
        doc_ids, lengths = np.frombuffer(
            self._file.read_at(16 * self._count, _HEADER_BYTES), "<i8"
        ).reshape(2, -1)
        return [None] * self._unnamed + doc_ids[self._unnamed :].tolist(), lengths


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _read_shard_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(path, start, n_tokens)`` for each shard.

    The cumulative sum has two levels, so the unpartitioned window only processes one row per write task.
    """
    index = _read_index(spark, folder)
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    part_offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"),
    )
    offset_in_part = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("shard")
    ) - F.col("n_tokens")
    return index.join(part_offsets, "part").select(
        F.concat(
            F.lit(f"{filesystem.qualify_path(spark, folder)}/shards/"), "file_name"
        ).alias("path"),
        (F.col("base") + offset_in_part).alias("start"),
        "n_tokens",
    )


def _write_shards(
    documents: Iterator[tuple], folder: str, shard_tokens: int
) -> Iterator[tuple]:
    partition_id = TaskContext.get().partitionId()
    for shard_id, rows in enumerate(
        chunk_by_size(documents, lambda row: len(row[1]) // ID_BYTES, shard_tokens)
    ):
        doc_ids, encodings = zip(*rows, strict=True)
        metadata = np.array(
            [
                [doc_id or 0 for doc_id in doc_ids],
                [len(ids) // ID_BYTES for ids in encodings],
            ],
            "<i8",
        )
        tokens = np.frombuffer(b"".join(encodings), ID_TYPE)
        file_name = f"{partition_id:06d}-{shard_id:05d}.tokens"
        with task_files.publishing(f"{folder}/shards/{file_name}") as file:
            file.write(
                struct.pack(_HEADER_FORMAT, _MAGIC, len(rows), doc_ids.count(None))
                + metadata.tobytes()
            )
            file.write(addressable_codes.encode(tokens))
        yield file_name, partition_id, shard_id, len(rows), len(tokens)


def _read_documents(shards: Iterator[tuple]) -> Iterator[tuple]:
    for path, shard_start in shards:
        with task_files.open_ranges(path) as file:
            shard, position = Shard(file), 0
            doc_ids, lengths = shard.documents()
            for batch in slice_by_size(lengths, _TOKENS_PER_READ):
                tokens = shard.codes.read(position, int(lengths[batch].sum()))
                for doc_id, ids in zip(
                    doc_ids[batch],
                    np.split(tokens, np.cumsum(lengths[batch])[:-1]),
                    strict=True,
                ):
                    yield doc_id, shard_start + position, len(ids), ids.tobytes()
                    position += len(ids)


def _read_tokens(requests: Iterator[tuple]) -> Iterator[tuple]:
    for path, shard_requests in groupby(requests, itemgetter(0)):
        with task_files.open_ranges(path) as file:
            codes = Shard(file).codes
            yield from (
                (position, int(codes.read(position - start)[0]))
                for _, start, position in shard_requests
            )
