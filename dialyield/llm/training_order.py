"""Write token shards in training order.

Documents are tokenised, concatenated in hash order, and split into fixed-length sequences. A keyed
Feistel permutation assigns every sequence a slot in the training order. Each task receives one
range of slots and writes it as a fixed-stride shard, so a trainer reads the files sequentially and
resumes at any step with a single seek. The output depends only on the rows and the key, not on
partitioning, so task retries are idempotent.

    manifest.json       sizes, dtype and key; written last
    shard-000000.bin    contiguous sequences of little-endian token ids
    index/              Parquet, one row per sequence
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialyield.llm.byte_pairs import read_ranks, get_worker_encoding
from dialyield.llm.feistel import permute
from dialyield.llm.grouping import (
    select_id_and_text,
    set_default_arrow_batch_size,
    get_shuffle_partitions,
)
from dialyield.llm.text_arrays import (
    lengths_to_offsets,
    positions_within_runs,
    text_bytes,
    split_text_batches,
)
from dialyield.sources import files
from dialyield.sources.scratch import materialize, scratch_scope, write_and_reload

_MANIFEST = "manifest.json"
_INDEX_SCHEMA = (
    "slot long, shard long, byte_offset long, sequence_id long, n_tokens long,"
    " doc_ids array<long>, sha256 string"
)


@dataclass(frozen=True)
class Manifest:
    """Metadata a reader needs to locate a slot in the shards."""

    key: str
    sequence_tokens: int
    shard_sequences: int
    n_tokens: int
    end_id: int  # end-of-document token, also used to pad the last sequence
    dtype: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_tokens * np.dtype(self.dtype).itemsize


def write_training_order(
    docs: DataFrame,
    output_dir: str,
    key: str = "epoch-0",
    sequence_tokens: int = 2048,
    shard_sequences: int = 4096,
    ranks_path: str | None = None,
    passes: int = 3,
) -> DataFrame:
    """Write ``docs`` as token shards to ``output_dir`` and return the index.

    ``output_dir`` must be new or empty, and accessible to all executors. The index holds each
    sequence's ``slot``, ``shard``, ``byte_offset``, ``sequence_id`` (before the permutation),
    ``n_tokens`` (excluding padding), ``doc_ids`` and ``sha256``. A different ``key`` reorders the
    same sequences. The shards are written in ``passes`` jobs, so that shuffle files hold only a
    fraction of the tokens at a time.

    Null and empty texts add no tokens, and an empty table produces a manifest without shards. Null
    ids are listed as null, duplicate rows are kept, and other columns are ignored.
    """
    spark = docs.sparkSession
    if min(sequence_tokens, shard_sequences, passes) < 1:
        raise ValueError("sequence_tokens, shard_sequences and passes must be positive")
    if files.list_folder(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    fs, root = _resolve_filesystem(output_dir)
    fs.create_dir(files.join(root, "index"))
    set_default_arrow_batch_size(spark)
    ranks = read_ranks(ranks_path)
    dtype = "<u2" if len(ranks) < 1 << 16 else "<u4"
    with scratch_scope(spark):
        tokens_df = materialize(
            _assign_stream_positions(_tokenise_documents(docs, ranks, dtype)),
            "tokens",
            compression="zstd",
        )
        bucket_sizes = sorted(
            tokens_df.groupBy("stretch").agg(F.sum("n_tokens")).collect()
        )
        offsets = lengths_to_offsets([size for _, size in bucket_sizes]).tolist()
        manifest = Manifest(
            key, sequence_tokens, shard_sequences, offsets[-1], len(ranks), dtype
        )
        bucket_offsets = {
            bucket: offset for (bucket, _), offset in zip(bucket_sizes, offsets)
        }
        shards_per_pass = max(1, -(-manifest.n_shards // passes))
        for start in range(0, manifest.n_shards, shards_per_pass):
            shards = range(start, min(start + shards_per_pass, manifest.n_shards))
            chunks = _pieces(tokens_df, bucket_offsets, manifest, shards)
            sharded_df = chunks.repartitionById(
                len(shards), (F.col("shard") - start).cast("int")
            )
            write_and_reload(
                _write_shards(sharded_df, output_dir, manifest),
                files.join(output_dir, "index", f"from={start}"),
            )
    _write_atomically(
        output_dir, _MANIFEST, json.dumps(asdict(manifest), indent=2).encode()
    )
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(files.join(output_dir, "index"))
        .drop("from")
    )


def read_manifest(directory: str) -> Manifest:
    """Read the manifest in ``directory``. A missing manifest means the write did not complete."""
    fs, root = _resolve_filesystem(directory)
    with fs.open_input_stream(files.join(root, _MANIFEST)) as stream:
        return Manifest(**json.loads(stream.read()))


def read_sequences(directory: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order starting at ``start_slot``, for a trainer's data loader."""
    manifest, (fs, root) = read_manifest(directory), _resolve_filesystem(directory)
    start_shard, start_row = divmod(
        min(start_slot, manifest.n_sequences), manifest.shard_sequences
    )
    for shard in range(start_shard, manifest.n_shards):
        with fs.open_input_file(files.join(root, _shard_name(shard))) as stream:
            stream.seek(start_row * manifest.stride if shard == start_shard else 0)
            while data := stream.read(manifest.stride):
                yield np.frombuffer(data, manifest.dtype)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _resolve_filesystem(directory: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", str(directory)))


def _write_atomically(directory: str, name: str, content: bytes | memoryview) -> None:
    """Write to a temporary file and rename it, so concurrent attempts never expose partial data."""
    fs, root = _resolve_filesystem(directory)
    temp_path = files.join(root, f".{name}.{uuid.uuid4().hex}")
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, files.join(root, name))


def _tokenise_documents(
    docs: DataFrame, ranks: dict[bytes, int], dtype: str
) -> DataFrame:
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})
    end_token = np.array(len(ranks), dtype).tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            encode = get_worker_encoding(broadcast_ranks).encode_to_numpy
            token_ids = [
                encode(text, disallowed_special=())
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "draw": batch["draw"],
                    "n_tokens": [len(ids) + 1 for ids in token_ids],
                    "tokens": [
                        ids.astype(dtype).tobytes() + end_token for ids in token_ids
                    ],
                }
            )

    texts = (
        select_id_and_text(docs)
        .filter("text != ''")
        .withColumn("draw", F.xxhash64("doc_id", "text"))
    )
    return texts.mapInArrow(
        tokenise, "doc_id long, draw long, n_tokens long, tokens binary"
    )


def _assign_stream_positions(tokens_df: DataFrame) -> DataFrame:
    """Split the hash range into a few buckets per task; add each row's offset within its bucket."""
    bucket_bits = (8 * get_shuffle_partitions(tokens_df)).bit_length()
    window = Window.partitionBy("stretch").orderBy("draw", "doc_id")
    running_total = F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bucketed_df = tokens_df.withColumn(
        "stretch", F.shiftright("draw", 64 - bucket_bits)
    )
    return bucketed_df.withColumn("place", running_total - F.col("n_tokens")).drop(
        "draw"
    )


def _pieces(
    tokens_df: DataFrame,
    bucket_offsets: dict[int, int],
    manifest: Manifest,
    shards: range,
) -> DataFrame:
    """Split documents at sequence boundaries and keep the chunks that belong to ``shards``."""
    seq_len = manifest.sequence_tokens
    itemsize = np.dtype(manifest.dtype).itemsize

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch["place"].to_numpy() + [
                bucket_offsets[b] for b in batch["stretch"].to_pylist()
            ]
            counts = (
                (starts + batch["n_tokens"].to_numpy() - 1) // seq_len
                - starts // seq_len
                + 1
            )
            doc_idx = np.repeat(np.arange(len(batch)), counts)
            sequence_ids = starts[doc_idx] // seq_len + positions_within_runs(counts)
            chunk_starts = np.maximum(sequence_ids * seq_len, starts[doc_idx])
            data, bounds = text_bytes(batch["tokens"])
            offsets = np.append(
                bounds[doc_idx] + (chunk_starts - starts[doc_idx]) * itemsize, len(data)
            )
            tokens = pa.Array.from_buffers(
                pa.large_binary(),
                len(doc_idx),
                [None, *map(pa.py_buffer, (offsets, data))],
            )
            shard, row = np.divmod(
                permute(sequence_ids, manifest.n_sequences, manifest.key),
                manifest.shard_sequences,
            )
            yield pa.record_batch(
                {
                    "shard": shard,
                    "row": row,
                    "column": chunk_starts % seq_len,
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "tokens": tokens.cast(pa.binary()),
                }
            ).filter((shard >= shards.start) & (shard < shards.stop))

    return tokens_df.mapInArrow(
        split_documents, "shard long, row long, column long, doc_id long, tokens binary"
    )


def _write_shards(
    sharded_df: DataFrame, output_dir: str, manifest: Manifest
) -> DataFrame:
    """Write each partition's chunks as one shard file and return the index rows."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = pa.Table.from_batches(list(batches))
        chunks = chunks.sort_by([("row", "ascending"), ("column", "ascending")])
        shard = chunks["shard"][0].as_py()
        chunk_rows = chunks["row"].to_numpy()
        data, bounds = text_bytes(chunks["tokens"].combine_chunks())
        row_offsets = np.searchsorted(chunk_rows, np.arange(chunk_rows[-1] + 2))
        lengths = np.diff(bounds[row_offsets]) // np.dtype(manifest.dtype).itemsize
        sequences = np.full(
            (len(lengths), manifest.sequence_tokens), manifest.end_id, manifest.dtype
        )
        sequences[np.arange(manifest.sequence_tokens) < lengths[:, None]] = data.view(
            manifest.dtype
        )
        _write_atomically(output_dir, _shard_name(shard), sequences.tobytes())
        rows = np.arange(len(lengths))
        slots = shard * manifest.shard_sequences + rows
        yield pa.record_batch(
            {
                "slot": slots,
                "shard": np.full(len(rows), shard),
                "byte_offset": rows * manifest.stride,
                "sequence_id": permute(
                    slots, manifest.n_sequences, manifest.key, inverse=True
                ),
                "n_tokens": lengths,
                "doc_ids": pa.ListArray.from_arrays(
                    pa.array(row_offsets, pa.int32()), chunks["doc_id"].combine_chunks()
                ),
                "sha256": [
                    hashlib.sha256(sequence).hexdigest() for sequence in sequences
                ],
            }
        )

    return sharded_df.mapInArrow(write_partition, _INDEX_SCHEMA)
