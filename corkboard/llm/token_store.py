"""Sharded binary storage for token ids, with random access by document.

Each document is a separate zstandard frame. Short frames compress poorly on their own, so all
frames share a dictionary trained on serialised id arrays. A store is a directory containing::

    dictionary.zdict   the dictionary; empty if the corpus was too small to train one
    shards/*.bin       8 magic bytes, the dictionary's SHA-256, then frames by ascending doc_id
    index/             Parquet: doc_id, shard, offset, length, n_tokens, tokens_before (in shard)
    manifest.json      the id type, the dictionary's SHA-256, and each shard's starting token offset

Each task attempt writes a uniquely named shard, and only the attempt that Spark commits is indexed.
The manifest is written last, so a store without one is incomplete. The directory may be on any file
system accessible to both Spark and PyArrow.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.llm.batches import (
    binary_array,
    lengths_to_offsets,
    buffers,
    iter_chunk_slices,
    list_array,
    cache_per_worker,
    configure_arrow_batch_size,
    run_offsets,
    encode_utf8,
)
from corkboard.llm.samples import collect_excerpts
from corkboard.llm.token_encoding import IdSerializer, TokenEncoding
from corkboard.sources.object_store import open_store

MAGIC = b"TOKZSTD1"
INDEX_SCHEMA = "doc_id long, shard string, offset long, length long, n_tokens long, tokens_before long"

_COMPRESSION_LEVEL = 3
_TOKENS_PER_READ = 1 << 20


@dataclass(frozen=True)
class _StoreDirectory:
    """A handle to a store's directory, usable from both tasks and the submitting process."""

    system: FileSystem
    root: str

    def create(self, name: str) -> pa.NativeFile:
        return self.system.open_output_stream(f"{self.root}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        return self.system.open_input_file(f"{self.root}/{name}")


def write_token_store(
    docs_df: DataFrame,
    location: str,
    encoding: TokenEncoding,
    *,
    shards: int | None = None,
    sample_documents: int = 2000,
    sample_characters: int = 2048,
    dictionary_bytes: int = 110 << 10,
) -> None:
    """Tokenize each document in full and write a new store at ``location``, which must not exist.

    Null or empty text is stored as just the end id. Rows with a null ``doc_id`` are dropped,
    duplicates are kept, and other columns are ignored. Empty input produces an empty store. Only
    compressed frames are shuffled, into ``shards`` id ranges (default: the shuffle partition count).

    The dictionary mainly benefits short documents, so it is trained on ``sample_characters``
    characters from each of at most ``sample_documents`` texts.
    """
    store_dir = _StoreDirectory(*open_store(location))
    if store_dir.system.get_file_info(store_dir.root).type != FileType.NotFound:
        raise FileExistsError(location)
    configure_arrow_batch_size()
    spark = docs_df.sparkSession
    docs_df = docs_df.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    serializer = IdSerializer(encoding)
    samples = serializer(collect_excerpts(docs_df, sample_documents, sample_characters))
    dictionary = _train_dictionary(samples, dictionary_bytes)
    digest = hashlib.sha256(dictionary).digest()
    store_dir.system.create_dir(f"{store_dir.root}/shards")
    with store_dir.create("dictionary.zdict") as file:
        file.write(dictionary)

    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    probabilities = [(shard_index + 1) / shards for shard_index in range(shards)]
    upper_bounds = docs_df.approxQuantile(
        "doc_id", probabilities, relativeError=0.1 / shards
    )
    get_serializer = cache_per_worker(lambda: IdSerializer(encoding))
    frames_df = docs_df.select("doc_id", encode_utf8("text").alias("text")).mapInArrow(
        lambda batches: _compress(
            batches, get_serializer(), dictionary, np.array(upper_bounds[:-1])
        ),
        "doc_id long, part int, n_tokens long, frame binary",
    )
    (
        frames_df.repartitionById(shards, "part")
        .sortWithinPartitions("doc_id", "frame")
        .mapInArrow(
            lambda batches: _write_shard(batches, store_dir, MAGIC + digest),
            INDEX_SCHEMA,
        )
        .write.parquet(f"{location}/index")
    )

    shard_totals = sorted(
        _read_index(spark, location).groupBy("shard").agg(F.sum("n_tokens")).collect()
    )
    shard_starts = accumulate((n_tokens for _, n_tokens in shard_totals), initial=0)
    manifest = {
        "id_type": serializer.id_type,
        "end_id": encoding.end_id,
        "dictionary_sha256": digest.hex(),
        "shard_starts": {
            shard: start for (shard, _), start in zip(shard_totals, shard_starts)
        },
    }
    with store_dir.create("manifest.json") as file:
        file.write(json.dumps(manifest, indent=1).encode())


def read_token_store(
    spark: SparkSession,
    location: str,
    doc_ids: list[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read a store as (doc_id, start, n_tokens, ids), where ``start`` is the global token offset.

    If ``doc_ids`` is given, only those documents' frames are fetched. ``ids`` is an array, or binary
    little-endian 32-bit integers if ``packed`` is set. The read fails if the dictionary or a shard
    does not match the recorded hash, or if a frame fails its checksum.
    """
    store_dir = _StoreDirectory(*open_store(location))
    with store_dir.open("manifest.json") as manifest_file, store_dir.open(
        "dictionary.zdict"
    ) as dictionary_file:
        manifest = json.load(manifest_file)
        dictionary = dictionary_file.read()
    digest = hashlib.sha256(dictionary).digest()
    if digest.hex() != manifest["dictionary_sha256"]:
        raise ValueError(f"{location} was written with another dictionary")

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for entries in chain.from_iterable(map(_group_contiguous_entries, batches)):
            shard = entries["shard"][0].as_py()
            frames = _read_frames(store_dir, shard, MAGIC + digest, entries)
            serialized = pa.array(
                [decompressor.decompress(frame) for frame in frames], pa.binary()
            )
            ids, offsets = buffers(serialized, manifest["id_type"])
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"],
                    "start": entries["tokens_before"].to_numpy()
                    + manifest["shard_starts"][shard],
                    "n_tokens": np.diff(offsets),
                    "ids": (binary_array if packed else list_array)(
                        ids.astype("<i4"), offsets
                    ),
                }
            )

    index_df = _read_index(spark, location)
    if doc_ids is not None:
        index_df = index_df.filter(F.col("doc_id").isin(doc_ids))
    id_type = "binary" if packed else "array<int>"
    return index_df.mapInArrow(
        read_documents, f"doc_id long, start long, n_tokens long, ids {id_type}"
    )


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails when there are too few samples, so fall back to an empty dictionary.
        return b""


def _compress(
    batches: Iterator[pa.RecordBatch],
    serializer: IdSerializer,
    dictionary: bytes,
    upper_bounds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_checksum=True, write_dict_id=False
    )
    bytes_per_id = np.dtype(serializer.id_type).itemsize
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            serialized, doc_ids = (
                serializer(batch["text"][row_slice]),
                batch["doc_id"][row_slice],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "part": np.searchsorted(upper_bounds, doc_ids.to_numpy()).astype(
                        np.int32
                    ),
                    "n_tokens": [
                        len(id_bytes) // bytes_per_id for id_bytes in serialized
                    ],
                    "frame": [compressor.compress(id_bytes) for id_bytes in serialized],
                }
            )


def _write_shard(
    batches: Iterator[pa.RecordBatch], store_dir: _StoreDirectory, header: bytes
) -> Iterator[pa.RecordBatch]:
    """Stream one task's frames into a shard file and yield their index entries."""
    if (first_batch := next(batches, None)) is None:
        return
    shard_name = f"{first_batch['part'][0].as_py():08}-{uuid.uuid4().hex}.bin"
    bytes_written, tokens_written = len(header), 0
    with store_dir.create(f"shards/{shard_name}") as shard:
        shard.write(header)
        for batch in chain([first_batch], batches):
            data, frame_offsets = buffers(batch["frame"])
            token_offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
            shard.write(data)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": pa.repeat(shard_name, batch.num_rows),
                    "offset": bytes_written + frame_offsets[:-1],
                    "length": np.diff(frame_offsets),
                    "n_tokens": batch["n_tokens"],
                    "tokens_before": tokens_written + token_offsets[:-1],
                }
            )
            bytes_written, tokens_written = (
                bytes_written + frame_offsets[-1],
                tokens_written + token_offsets[-1],
            )


def _group_contiguous_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index entries into contiguous, size-bounded groups that each need a single read."""
    shard_indices = entries["shard"].dictionary_encode().indices.to_numpy()
    skipped_bytes = (
        entries["offset"].to_numpy()
        - lengths_to_offsets(entries["length"].to_numpy())[:-1]
    )
    read_buckets = entries["tokens_before"].to_numpy() // _TOKENS_PER_READ
    return (
        entries[a:b]
        for a, b in pairwise(
            run_offsets(shard_indices, skipped_bytes, read_buckets).tolist()
        )
    )


def _read_frames(
    store_dir: _StoreDirectory, shard_name: str, header: bytes, entries: pa.RecordBatch
) -> list[bytes]:
    frame_offsets = lengths_to_offsets(entries["length"].to_numpy()).tolist()
    with store_dir.open(f"shards/{shard_name}") as shard:
        if shard.read_at(len(header), 0) != header:
            raise ValueError(
                f"the shard {shard_name} was written with another dictionary"
            )
        data = shard.read_at(frame_offsets[-1], entries["offset"][0].as_py())
    return [data[start:stop] for start, stop in pairwise(frame_offsets)]


def _read_index(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{location}/index")
