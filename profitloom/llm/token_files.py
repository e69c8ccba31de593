"""Read and write a tokenized corpus as a folder of seekable, compressed files.

Each task attempt writes uniquely named files. A Parquet manifest, which Spark commits only for
successful attempts, lists the corpus files and their order, so orphaned files from a lost executor
are never read. The folder can be on any file system that PyArrow supports.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, lit, spark_partition_id

from profitloom.llm.batches import lengths_to_offsets, run_starts
from profitloom.llm.corpus import DOC_KEY_COLUMNS, select_keyed_text
from profitloom.llm.seekable import TokenFileReader, TokenFileWriter
from profitloom.llm.tokenization import BroadcastTokenizer
from profitloom.operators.sizing import estimate_partition_count, shuffle_partitions
from profitloom.storage.files import exists, join_path, qualify_path

_MANIFEST_SCHEMA = "slice int, number int, file string, documents long, tokens long"
_FRAME_SCHEMA = "doc_id long, file string, file_start long, frame long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_INPUT_BYTES_PER_TASK = 128 * 2**20
_DOCUMENTS_PER_FILE = 2**19
_TOKENS_PER_BATCH = 2**21
_BUFFER_BYTES = 2**20


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: BroadcastTokenizer
) -> Iterator[tuple[int, int | None, np.ndarray]]:
    for chunk, token_ids, offsets in tokenizer.encode(batches):
        columns = chunk["slice"].to_pylist(), chunk["doc_id"].to_pylist()
        yield from zip(*columns, np.split(token_ids, offsets[1:-1]))


def _write_slice(
    batches: Iterator[pa.RecordBatch],
    tokenizer: BroadcastTokenizer,
    folder: str,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    documents = _encode_documents(batches, tokenizer)
    for file_index, first_doc in enumerate(documents):
        file_name = f"tokens-{first_doc[0]:06}-{file_index:04}-{uuid4().hex}.zst"
        fs.create_dir(root)
        with fs.open_output_stream(
            f"{root}/{file_name}", None, _BUFFER_BYTES
        ) as stream:
            writer, num_tokens = TokenFileWriter(stream), 0
            for num_docs, (_, doc_id, token_ids) in enumerate(
                chain([first_doc], documents), start=1
            ):
                writer.add(doc_id, token_ids)
                num_tokens += len(token_ids)
                if num_tokens >= file_tokens or num_docs == _DOCUMENTS_PER_FILE:
                    break
            writer.finish()
        sort_keys = {
            "slice": np.int32([first_doc[0]]),
            "number": np.int32([file_index]),
        }
        yield pa.record_batch(
            sort_keys
            | {"file": [file_name], "documents": [num_docs], "tokens": [num_tokens]}
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 2**27,
) -> None:
    """Tokenize each text, append ``end_id``, and write the documents in ascending ``doc_id`` order.

    A file is closed at the first document boundary where it has at least ``file_tokens`` tokens.
    Raises `FileExistsError` if the folder already contains a corpus.

    Null and empty texts are encoded as just ``end_id``, and long texts are never split across
    frames. Null ids sort first. Duplicate rows are preserved, and texts that share an id are ordered
    by their hash. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    manifest_path = join_path(folder, "manifest")
    if exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    num_partitions = estimate_partition_count(
        docs, _INPUT_BYTES_PER_TASK, shuffle_partitions(docs)
    )
    sorted_docs = (
        select_keyed_text(docs)
        .repartitionByRange(num_partitions, *DOC_KEY_COLUMNS)
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
    )
    write_partition = partial(
        _write_slice,
        tokenizer=BroadcastTokenizer(spark, tokenizer_path, end_id),
        folder=qualify_path(spark, folder),
        file_tokens=file_tokens,
    )
    manifest = sorted_docs.withColumn("slice", spark_partition_id()).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(manifest_path)


def _iter_file_readers(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[tuple[dict, TokenFileReader]]:
    fs, root = FileSystem.from_uri(folder)
    for batch in batches:
        for i in range(len(batch)):
            (row,) = batch.slice(i, 1).to_pylist()
            with fs.open_input_file(f"{root}/{row['file']}") as stream:
                yield row, TokenFileReader(stream)


def _list_frames(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for row, reader in _iter_file_readers(batches, folder):
        frames = np.flatnonzero(reader.has_id)
        file_columns = {
            name: pa.repeat(row[name], len(frames)) for name in ("file", "file_start")
        }
        yield pa.record_batch(
            {"doc_id": reader.doc_ids[frames], **file_columns, "frame": frames}
        )


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for row, reader in _iter_file_readers(batches, folder):
        token_offsets = row["file_start"] + lengths_to_offsets(reader.lengths)
        selected_frames = (
            np.sort(row["frames"])
            if "frames" in row
            else np.arange(len(reader.lengths))
        )
        batch_ids = (
            lengths_to_offsets(reader.lengths[selected_frames])[:-1]
            // _TOKENS_PER_BATCH
        )
        for frames in np.split(selected_frames, run_starts(batch_ids)[1:]):
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        reader.doc_ids[frames], mask=~reader.has_id[frames]
                    ),
                    "start": token_offsets[frames],
                    "n_tokens": reader.lengths[frames],
                    "ids": pa.array(
                        [reader.read(frame).tobytes() for frame in frames], pa.binary()
                    ),
                }
            )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read the ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of the stored documents.

    ``start`` is the document's token offset in the corpus, and ``ids`` are little-endian unsigned
    32-bit integers. If ``doc_ids`` (a DataFrame with a ``doc_id`` column) is given, only the frames
    of those documents are fetched and decompressed; unknown and null ids match nothing. A corrupt
    frame fails the job with `CorruptTokenFileError`.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        join_path(folder, "manifest")
    )
    # This unpartitioned window processes only one row per file, not one per document.
    preceding_files = Window.orderBy("slice", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_start = coalesce(F.sum("tokens").over(preceding_files), lit(0)).alias(
        "file_start"
    )
    num_partitions = shuffle_partitions(manifest)
    folder_uri = qualify_path(spark, folder)
    files = manifest.select("file", file_start).repartition(num_partitions)
    if doc_ids is not None:
        frames = files.mapInArrow(
            partial(_list_frames, folder=folder_uri), _FRAME_SCHEMA
        )
        matched_frames = frames.join(
            doc_ids.select("doc_id").distinct(), "doc_id", "semi"
        )
        frames_by_file = matched_frames.repartition(num_partitions, "file").groupBy(
            "file", "file_start"
        )
        files = frames_by_file.agg(collect_list("frame").alias("frames"))
    return files.mapInArrow(partial(_read_frames, folder=folder_uri), _DOCUMENT_SCHEMA)
