"""Read and write token ids as Arrow stream files of fixed-length sequences.

A folder contains ``part-<n>.arrows`` files and a Parquet ``manifest``, written last, that lists them.
Concatenated in order without padding, the files form a single token stream. Each row is a sequence:

- ``input_ids``: a fixed-size list of unsigned 16-bit ids, or 32-bit ones if the vocabulary needs them;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``doc_ids`` and ``doc_ends``: the documents that end in this sequence, and their exclusive end offsets.

Fixed-size lists have no offsets and the files are uncompressed, so a trainer can memory-map a file
for zero-copy access to any sequence; see :class:`TokenFile`.
"""

from __future__ import annotations

import bisect
import itertools
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.arrays import rebatch_by_bytes, lengths_to_offsets
from tallydock.llm.corpus import get_shuffle_partitions, text_bytes
from tallydock.llm.encoding import Encoder
from tallydock.llm.transport import CachedBroadcast, map_batches
from tallydock.sources.filesystem import Folder
from tallydock.sources.literals import create_local_df

_MANIFEST_SCHEMA = "part int, file string, first_token bigint, n_tokens bigint"
_DIGEST_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")]
)
_CHUNK_BYTES = 4 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 2_048,
    max_files: int | None = None,
) -> None:
    """Tokenize each full ``text``, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

    ``folder`` must be new or empty, and on a file system that PyArrow can reach from every executor.
    Up to ``max_files`` tasks (by default one per shuffle partition) each stream one range partition to
    a hidden file and rename it on completion, which makes task retries idempotent.

    A null or empty text produces only ``eos_id``. Null ``doc_id`` values sort first. Rows with a duplicate
    ``doc_id`` are all written, ordered by text hash. Other columns are ignored. Empty input writes no part files.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if target.matching("*"):
        raise FileExistsError(f"{folder} is not empty.")
    if sequence_length < 1 or not 0 <= eos_id < 2**32:
        raise ValueError(
            "Sequences need a positive length, and the end id must fit into 32 bits."
        )
    root_url = target.url("")
    encoder = Encoder(tokenizer_path)
    schema = _build_file_schema(
        pa.uint16() if max(encoder.largest_id, eos_id) < 2**16 else pa.uint32(),
        sequence_length,
    )
    broadcast_encoder = CachedBroadcast(spark, encoder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core. By default the tokenizer starts a thread per host core, each retaining memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        sequences = _pack_sequences(
            rebatch_by_bytes(batches, _CHUNK_BYTES),
            broadcast_encoder.get(),
            eos_id,
            schema,
        )
        if (first_batch := next(sequences, None)) is not None:
            file_name = f"part-{TaskContext.get().partitionId():07d}.arrows"
            n_tokens = _write_stream(
                root_url, file_name, schema, itertools.chain([first_batch], sequences)
            )
            yield pa.record_batch({"file": [file_name], "n_tokens": [n_tokens]})

    sort_keys = ["doc_id", F.xxhash64("bytes")]
    texts = documents.select(F.col("doc_id").cast("bigint"), text_bytes())
    texts = texts.repartitionByRange(
        max_files or get_shuffle_partitions(documents), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    written_files = sorted(
        map_batches(texts, write_partition, "file string, n_tokens bigint").collect()
    )
    broadcast_encoder.release()

    token_offsets = lengths_to_offsets([row.n_tokens for row in written_files]).tolist()
    manifest = [
        (part, row.file, token_offsets[part], row.n_tokens)
        for part, row in enumerate(written_files)
    ]
    create_local_df(spark, manifest, _MANIFEST_SCHEMA).write.parquet(
        target.url("manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its zero-based ``part``, ``n_tokens`` and ``first_token`` stream offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        Folder(spark, folder).url("manifest")
    )


def digest_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files, one per task, and compute a digest for each document.

    Returns ``doc_id``, its ``start`` offset in the token stream, ``n_tokens``, the ``ids_crc32`` checksum
    of its ids as little-endian unsigned 32-bit integers, and its ``file``. The EOS token is included.
    """
    root_url = Folder(spark, folder).url("")
    manifest = read_manifest(spark, folder)

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(root_url)
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with fs.open_input_stream(f"{path}/{entry['file']}") as stream:
                for digests in _compute_digests(
                    pa.ipc.open_stream(stream), entry["first_token"], entry["n_tokens"]
                ):
                    yield digests.append_column(
                        "file", pa.repeat(root_url + entry["file"], len(digests))
                    )

    partitioned = manifest.repartitionById(max(manifest.count(), 1), "part")
    return map_batches(
        partitioned,
        digest_partition,
        "".join(f"{name} bigint, " for name in _DIGEST_SCHEMA.names) + "file string",
    )


class TokenFile:
    """Random access to the sequences in a local file. Token ids are views of the memory-mapped file."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._offsets = lengths_to_offsets(
            [len(batch) for batch in self._batches]
        ).tolist()

    def __len__(self) -> int:
        return self._offsets[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at ``index``."""
        index = range(len(self))[index]
        batch_index = bisect.bisect_right(self._offsets, index) - 1
        batch = self._batches[batch_index]
        row = index - self._offsets[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _build_file_schema(id_type: pa.DataType, sequence_length: int) -> pa.Schema:
    return pa.schema(
        {
            "input_ids": pa.list_(id_type, sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
    )


def _pack_sequences(
    documents: Iterable[pa.RecordBatch],
    encoder: Encoder,
    eos_id: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each chunk and yield its full sequences, carrying leftover tokens into the next chunk."""
    sequence_length = schema.field("input_ids").type.list_size
    ids = np.empty(0, np.uint32)
    doc_ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for chunk in documents:
        new_ids, offsets = encoder.encode(chunk["bytes"])
        doc_ends = np.concatenate(
            [doc_ends, len(ids) + offsets[1:] + np.arange(1, len(offsets))]
        )
        ids = np.concatenate([ids, np.insert(new_ids, offsets[1:], eos_id)])
        doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
        if n_packed := len(ids) - len(ids) % sequence_length:
            n_complete_docs = int(np.searchsorted(doc_ends, n_packed, "right"))
            yield _build_sequence_batch(
                ids[:n_packed],
                doc_ids[:n_complete_docs],
                doc_ends[:n_complete_docs],
                schema,
            )
            ids = ids[n_packed:]
            doc_ends = doc_ends[n_complete_docs:] - n_packed
            doc_ids = doc_ids[n_complete_docs:]
        # Otherwise Arrow's memory pool retains the old copies of the word cache as it grows.
        pa.default_memory_pool().release_unused()
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, doc_ends, schema)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    list_type = schema.field("input_ids").type
    sequence_length = list_type.list_size
    padding = (0, -len(ids) % list_type.list_size)
    padded = pa.array(
        np.pad(ids.astype(list_type.value_type.to_pandas_dtype()), padding)
    )
    doc_offsets = pa.array(
        np.searchsorted(
            doc_ends, np.arange(0, len(padded) + 1, sequence_length), "right"
        ),
        pa.int32(),
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(padded, sequence_length),
        pa.FixedSizeListArray.from_arrays(
            pa.array(np.pad(np.ones(len(ids), bool), padding)), sequence_length
        ),
        pa.ListArray.from_arrays(doc_offsets, doc_ids),
        pa.ListArray.from_arrays(
            doc_offsets, pa.array((doc_ends - 1) % sequence_length + 1, pa.int32())
        ),
    ]
    return pa.record_batch(columns, schema)


def _resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URL, whose path is not percent-encoded."""
    fs, path = FileSystem.from_uri(quote(url, safe=":/@"))
    return fs, path.rstrip("/")


def _write_stream(
    root_url: str, file_name: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> int:
    """Write one Arrow stream file and return its token count, excluding padding."""
    fs, path = _resolve_filesystem(root_url)
    fs.create_dir(path)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    n_tokens = 0
    with fs.open_output_stream(temp_path) as stream, pa.ipc.new_stream(
        stream, schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
            n_tokens += batch["attention_mask"].values.true_count
    fs.move(temp_path, f"{path}/{file_name}")
    return n_tokens


def _compute_digests(
    batches: Iterable[pa.RecordBatch], first_token: int, n_tokens: int
) -> Iterator[pa.RecordBatch]:
    batch_start = doc_start = first_token
    checksum = 0
    for batch in batches:
        ids = (
            batch["input_ids"]
            .flatten()
            .to_numpy()
            .astype("<u4")[: batch["attention_mask"].flatten().true_count]
        )
        row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
        doc_ends = (
            row_indices * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        digests, offset = [], 0
        for doc_id, end in zip(
            batch["doc_ids"].flatten().to_pylist(), doc_ends.tolist()
        ):
            digests.append(
                (
                    doc_id,
                    doc_start,
                    batch_start + end - doc_start,
                    zlib.crc32(ids[offset:end], checksum),
                )
            )
            doc_start = batch_start + end
            checksum = 0
            offset = end
        checksum = zlib.crc32(ids[offset:], checksum)
        batch_start += len(ids)
        yield pa.RecordBatch.from_struct_array(
            pa.array(digests, pa.struct(_DIGEST_SCHEMA))
        )
    if doc_start != first_token + n_tokens:
        raise OSError(
            f"A token file holds {doc_start - first_token} ids, but the manifest lists {n_tokens}."
        )
