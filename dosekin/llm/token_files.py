"""Store a corpus as Huffman-encoded token ids in binary shards sorted by ``doc_id``.

All shards share one code built from corpus-wide token counts. Documents are encoded before sorting,
so the only large shuffle moves about one byte per token. Each shard is self-contained:

    MAGIC | encoded documents | one DOCUMENT entry per document | checkpoints | code lengths | TRAILER

Documents are split into blocks of ``block_size`` ids. Each block's bit offset is stored as a 64-bit checkpoint.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosekin.llm.batches import (
    Batches,
    Columns,
    binary_array,
    chunks,
    flatten_bytes,
    flatten_lists,
    list_array,
    map_batches,
    offsets_of,
    concat_ranges,
    row_ranges,
)
from dosekin.llm.byte_tokenizer import TextEncoder
from dosekin.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    id_and_text,
    select_with_doc_key,
)
from dosekin.llm.huffman import HuffmanCode, compute_code_lengths
from dosekin.llm.segments import pack_ids
from dosekin.llm.stores import (
    create_file,
    create_folder,
    open_file,
    read_manifest,
    write_manifest,
)
from dosekin.sources.workspace import release_materialized, materialize

MAGIC = b"TOKHUFF1"
DOCUMENT = np.dtype(
    [
        ("doc_id", "<i8"),
        ("id_is_null", "?"),
        ("n_tokens", "<u4"),
        ("n_bytes", "<u4"),
        ("crc32", "<u4"),
    ]
)
CHECKPOINT = np.dtype("<i8")
# Fields: document count, checkpoint count, code length count, block size, MAGIC.
TRAILER = "<QQQQ8s"

_DECODE_BYTES = 1 << 20


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    max_code_bits: int = 20,
    block_size: int = 256,
    tokens_per_shard: int = 1 << 24,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new directory.

    Empty text produces only ``end_id``. Documents with duplicate ids are ordered by text hash, and
    null ids sort last. Each document is tokenized by a single task, regardless of its length.
    """
    encoder = TextEncoder(tokenizer_file)
    output_dir = create_folder(docs_df.sparkSession, output_dir)
    vocab_size = max(encoder.n_ids, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")

    def tokenize(batches: Batches) -> Columns:
        for chunk, ids, offsets in encoder.encode(batches):
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            yield *chunk.drop_columns("text").columns, binary_array(
                terminated_ids, offsets + np.arange(len(offsets))
            )

    key_schema = f"{DOC_KEY_SCHEMA}, doc_id long"
    tokens_df = materialize(
        map_batches(
            select_with_doc_key(docs_df, *id_and_text()),
            tokenize,
            f"{key_schema}, ids binary",
        ),
        "token_ids",
    )
    token_counts = _count_ids(tokens_df, id_dtype, vocab_size)
    code_lengths = compute_code_lengths(token_counts, max_code_bits)

    def compress(batches: Batches) -> Columns:
        codec = HuffmanCode(code_lengths)
        for chunk in chunks(batches, "ids"):
            data, offsets = flatten_bytes(chunk["ids"])
            offsets = offsets // id_dtype.itemsize
            bits, checkpoints = codec.encode(data.view(id_dtype), offsets, block_size)
            yield *chunk.drop_columns("ids").columns, np.diff(offsets), binary_array(
                *bits
            ), list_array(*checkpoints)

    # Range partitioning samples its input in a separate pass, so materialize to avoid encoding twice.
    encoded_df = materialize(
        map_batches(
            tokens_df,
            compress,
            f"{key_schema}, n_tokens long, bits binary, checkpoints array<long>",
        ),
        "coded_ids",
    )
    release_materialized(tokens_df)
    n_shards = int(token_counts.sum()) // tokens_per_shard + 1
    shards_df = map_batches(
        encoded_df.repartitionByRange(n_shards, *DOC_KEY).sortWithinPartitions(
            *DOC_KEY
        ),
        lambda batches: _write_shard(batches, output_dir, code_lengths, block_size),
        "name string, shard int, n_documents long, n_tokens long",
    )
    write_manifest(shards_df, output_dir)
    release_materialized(encoded_df)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode a directory of shards into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned 32-bit
    integers. A corrupt shard fails the job with an error that includes its path.
    """

    def decode(batches: Batches) -> Columns:
        for batch in batches:
            for location, start_offset in zip(
                batch["location"].to_pylist(), batch["start"].to_pylist()
            ):
                with open_file(location) as file:
                    try:
                        yield from _read_shard(file, start_offset)
                    except ValueError as error:
                        raise ValueError(
                            f"cannot read the shard {location}: {error}"
                        ) from error

    # The unpartitioned window is safe because the manifest has only one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards_df = read_manifest(spark, input_dir).select(
        "location", start_offset.alias("start")
    )
    shards_df = shards_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_batches(
        shards_df, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_ids(tokens_df: DataFrame, id_dtype: np.dtype, vocab_size: int) -> np.ndarray:
    def count_tokens(batches: Batches) -> Columns:
        totals = np.zeros(vocab_size, np.int64)
        for chunk in chunks(batches, "ids"):
            totals += np.bincount(
                flatten_bytes(chunk["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield np.flatnonzero(totals), totals[totals > 0]

    ids, totals = (
        map_batches(tokens_df.select("ids"), count_tokens, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
        .columns
    )
    token_counts = np.zeros(vocab_size, np.int64)
    token_counts[ids.to_numpy()] = totals.to_numpy()
    return token_counts


def _write_shard(
    batches: Batches, output_dir: str, code_lengths: np.ndarray, block_size: int
) -> Columns:
    doc_index = [np.zeros(0, DOCUMENT)]
    checkpoints = [np.zeros(0, CHECKPOINT)]
    name, file = create_file(output_dir, "tok")
    with file:
        file.write(MAGIC)
        for batch in batches:
            data, offsets = flatten_bytes(batch["bits"])
            file.write(data)
            doc_ids = batch["doc_id"]
            fields = (
                doc_ids.fill_null(0),
                doc_ids.is_null(),
                batch["n_tokens"],
                np.diff(offsets),
                _checksums(data, offsets),
            )
            doc_index.append(np.rec.fromarrays(fields, dtype=DOCUMENT))
            checkpoints.append(
                flatten_lists(batch["checkpoints"])[0].astype(CHECKPOINT)
            )
        doc_index, checkpoints = np.concatenate(doc_index), np.concatenate(checkpoints)
        for section in (doc_index, checkpoints, code_lengths):
            file.write(section.tobytes())
        file.write(
            struct.pack(
                TRAILER,
                len(doc_index),
                len(checkpoints),
                len(code_lengths),
                block_size,
                MAGIC,
            )
        )
    yield [name], [TaskContext.get().partitionId()], [len(doc_index)], [
        int(doc_index["n_tokens"].sum())
    ]


def _read_shard(file: pa.NativeFile, start_offset: int) -> Iterator[tuple]:
    doc_index, checkpoints, codec, block_size = _read_footer(file)
    n_tokens = doc_index["n_tokens"].astype(np.int64)
    n_blocks = -(-n_tokens // block_size)
    byte_offsets, block_offsets, token_offsets = map(
        offsets_of, (doc_index["n_bytes"], n_blocks, n_tokens)
    )
    for start, end in row_ranges(byte_offsets, _DECODE_BYTES):
        rows = slice(start, end)
        offsets = byte_offsets[start : end + 1] - byte_offsets[start]
        data = np.frombuffer(
            file.read_at(offsets[-1], len(MAGIC) + byte_offsets[start]), np.uint8
        )
        if not np.array_equal(_checksums(data, offsets), doc_index["crc32"][rows]):
            raise ValueError("a document does not match its checksum")
        bit_offsets = checkpoints[
            block_offsets[start] : block_offsets[end]
        ] + np.repeat(8 * offsets[:-1], n_blocks[rows])
        remaining = np.repeat(
            n_tokens[rows], n_blocks[rows]
        ) - block_size * concat_ranges(0, n_blocks[rows])
        ids = codec.decode(data, bit_offsets, np.minimum(remaining, block_size))
        doc_ids = pa.array(
            doc_index["doc_id"][rows].copy(), mask=doc_index["id_is_null"][rows].copy()
        )
        yield doc_ids, start_offset + token_offsets[rows], n_tokens[rows], pack_ids(
            ids, offsets_of(n_tokens[rows])
        )


def _read_footer(
    file: pa.NativeFile,
) -> tuple[np.ndarray, np.ndarray, HuffmanCode, int]:
    trailer_offset = file.size() - struct.calcsize(TRAILER)
    trailer = (
        file.read_at(struct.calcsize(TRAILER), trailer_offset)
        if trailer_offset > 0
        else b""
    )
    if not trailer.endswith(MAGIC):
        raise ValueError("it is cut short, or not a token shard")
    n_documents, n_checkpoints, n_code_lengths, block_size, _ = struct.unpack(
        TRAILER, trailer
    )
    offsets = offsets_of(
        [
            n_documents * DOCUMENT.itemsize,
            n_checkpoints * CHECKPOINT.itemsize,
            n_code_lengths,
        ]
    )
    footer = np.frombuffer(
        file.read_at(offsets[-1], trailer_offset - offsets[-1]), np.uint8
    )
    doc_index, checkpoints, code_lengths = np.split(footer, offsets[1:-1])
    return (
        doc_index.view(DOCUMENT),
        checkpoints.view(CHECKPOINT),
        HuffmanCode(code_lengths),
        block_size,
    )


def _checksums(data: np.ndarray, offsets: np.ndarray) -> list[int]:
    return [
        zlib.crc32(data[start:end]) for start, end in zip(offsets[:-1], offsets[1:])
    ]
