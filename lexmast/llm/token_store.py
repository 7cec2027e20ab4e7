"""Write a tokenized corpus to a folder of binary token files, and read it back.

Executors write the files (see ``token_file``) with unique names per task attempt, and a Parquet
manifest lists the files from committed tasks. Readers use only the manifest, so orphaned files
from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast.kernels.worker import warm_up
from lexmast.llm.arrays import Ragged, text_slices
from lexmast.llm.columns import WorkerCachedModel, text_of
from lexmast.llm.token_file import TokenFileReader, TokenFileWriter
from lexmast.llm.tokenization import TextEncoder, TokenizationConfig
from lexmast.operators.ordered import add_running_totals
from lexmast.sources.storage import StoragePath

MANIFEST_FOLDER = "manifest"
_MANIFEST_SCHEMA = "task long, part long, file string, n_docs long, n_tokens long"
_IDS_PER_READ = 1 << 19


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenization: TokenizationConfig,
    doc_id: str = "doc_id",
    text: str = "text",
    ids_per_file: int = 1 << 26,
) -> DataFrame:
    """Write token ids to a new folder in ascending document id order, and return the manifest.

    Documents are range-partitioned by id in a single shuffle, then tokenized and packed as a
    stream. A task rolls over to a new file once the current one reaches ``ids_per_file`` tokens.
    Documents are never split across files.

    Null or empty text is encoded as just the end id, and long text is not truncated. Null document
    ids sort first, ties are ordered by text, and duplicate rows are preserved. Empty input produces
    an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    manifest_path = f"{folder}/{MANIFEST_FOLDER}"
    uri = StoragePath(spark, folder).arrow_uri
    vocabulary = Path(tokenization.file).read_bytes()
    encoder = WorkerCachedModel(spark, partial(TextEncoder, tokenization), vocabulary)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield batch["doc_id"][row_slice], encoder.get().encode(
                    batch["text"][row_slice]
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warm_up()
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        chunks = encode_batches(batches)
        for part, first_chunk in enumerate(chunks):
            filename = (
                f"tokens-{partition_id:06d}-{part:04d}-{uuid.uuid4().hex[:12]}.s8b"
            )
            with fs.open_output_stream(f"{root}/{filename}") as stream:
                writer = TokenFileWriter(stream)
                for doc_ids, token_ids in chain([first_chunk], chunks):
                    writer.add(doc_ids, token_ids)
                    if writer.n_tokens >= ids_per_file:
                        break
                writer.finish()
            counts = {"n_docs": writer.n_docs, "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "part": part, "file": filename, **counts}]
            )

    text_df = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), text_of(text).alias("text")
    )
    # Include a text prefix in the range key so that a skewed doc_id can span partitions.
    partitioned_df = text_df.repartitionByRange("doc_id", F.substring("text", 1, 64))
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(manifest_path)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)


def read_token_store(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Args:
        as_bytes: Return the ids as packed little-endian uint32 bytes instead of an array.
    """
    uri = StoragePath(spark, folder).arrow_uri
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{folder}/{MANIFEST_FOLDER}"
    )
    file_offsets = add_running_totals(
        manifest, ["task", "part"], end=F.col("n_tokens")
    ).select("file", (F.col("end") - F.col("n_tokens")).alias("start"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warm_up()
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _read_document_batches(
                    TokenFileReader(file), entry["start"], as_bytes
                )

    ids_type = "binary" if as_bytes else "array<long>"
    return file_offsets.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _read_document_batches(
    reader: TokenFileReader, start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    batch_boundaries = (
        np.flatnonzero(np.diff(reader.doc_offsets[:-1] // _IDS_PER_READ)) + 1
    )
    for start_doc, end_doc in pairwise(
        [0, *batch_boundaries.tolist(), len(reader.doc_ids)]
    ):
        offsets = reader.doc_offsets[start_doc : end_doc + 1]
        token_ids = Ragged(reader.read(offsets[0], offsets[-1]), offsets - offsets[0])
        if as_bytes:
            ids_column = pa.array(
                [tokens.astype("<u4").tobytes() for tokens in token_ids.lists()],
                pa.binary(),
            )
        else:
            ids_column = token_ids.to_arrow()
        doc_columns = {
            "doc_id": reader.doc_ids[start_doc:end_doc],
            "start": start + offsets[:-1],
        }
        yield pa.record_batch(
            {**doc_columns, "n_tokens": token_ids.lengths, "ids": ids_column}
        )
