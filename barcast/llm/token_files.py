"""Read and write a tokenised corpus as Huffman-coded binary files, sorted by document id.

All files share one code, built from corpus-wide token counts. Each file is self-contained:

    header       magic, vocabulary size, tokens per block, document count, block count
    lengths      one-byte code length per token id, which defines the canonical code
    documents    per document: doc_id, non-null flag, token count, encoded size in bytes
    checkpoints  per block: its starting bit offset within the document
    codes        most significant bit first; each document is byte-aligned

Integers are little-endian. Each block can be decoded independently. The Parquet table `manifest`
lists the files in order and is written last, so it acts as the commit marker.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm.bpe import BATCH_BYTES, broadcast_encoder, valid_utf8_text
from barcast.llm.corpus import doc_id, with_serial_ids
from barcast.llm.files import TaskFolder, task_file_name
from barcast.llm.huffman import HuffmanCode, compute_code_lengths
from barcast.llm.ragged import (
    Ragged,
    split_into_blocks,
    lengths_to_bounds,
    chunk_by_size,
)
from barcast.llm.tasks import Batches, map_batches, split_batches_by_bytes, sum_arrays
from barcast.operators.skew import repartition_by_keys
from barcast.scratch import materialize, create_scratch_folder, scratch_scope

MAGIC = b"HUFFIDS1"
HEADER_FORMAT = "<8sIIQQ"
DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("ids", "<u4"), ("bytes", "<u4")]
)
CHECKPOINT_DTYPE = np.dtype("<i8")
MANIFEST_SCHEMA = "file string, documents long, ids long"
MAX_CODE_BITS = 18
BLOCK_IDS = 256
FILE_BYTES = 32 << 20
ENCODE_BATCH_IDS = 1 << 18
DECODE_BATCH_IDS = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    max_code_bits: int = MAX_CODE_BITS,
    block_ids: int = BLOCK_IDS,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new folder at `path`.

    Null or empty text is written as `end_id` alone. Every row is written: null document ids sort
    first, and rows with the same id are ordered by content hash.
    """
    spark = docs.sparkSession
    folder = TaskFolder.unused(spark, path)
    with scratch_scope():
        encoded, code_lengths = _encode_documents(
            docs, tokenizer, end_id, max_code_bits, block_ids
        )

        def write_files(batches: Batches) -> Iterator[tuple]:
            for file_idx, batch in enumerate(
                _group_batches_into_files(batches, file_bytes)
            ):
                name = task_file_name(file_idx, "ids")
                with folder.create(name) as file:
                    file.writelines(_serialize_sections(batch, code_lengths, block_ids))
                yield [name], [len(batch)], [batch["ids"].sum().as_py()]

        sort_keys = ["doc_id", "content", "serial"]
        partitioned = encoded.withColumn(
            "content", F.xxhash64("codes")
        ).repartitionByRange(*sort_keys)
        manifest = map_batches(
            partitioned.sortWithinPartitions(*sort_keys), write_files, MANIFEST_SCHEMA
        )
        manifest.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the token files at `path` as `doc_id, start, n_tokens, ids`.

    `start` is the document's token offset in the corpus. `ids` holds the token ids packed as
    little-endian 32-bit integers.
    """
    folder = TaskFolder(spark, path)

    def read_files(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for name, start in zip(*batch.to_pydict().values()):
                with folder.open(name) as file:
                    for doc_ids, ids in _read_documents(file):
                        yield doc_ids, start + ids.bounds[
                            :-1
                        ], ids.lengths, ids.to_binary()
                        start += len(ids.values)

    # An unpartitioned window is safe here because the manifest has only one small row per file.
    start = F.sum("ids").over(Window.orderBy("file")) - F.col("ids")
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    files = repartition_by_keys(manifest.select("file", start.alias("start")), ["file"])
    return map_batches(
        files, read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    max_code_bits: int,
    block_ids: int,
) -> tuple[DataFrame, np.ndarray]:
    """Huffman-encode the documents before any shuffle, and return them with the code lengths."""
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer)
    vocab_size = max(tokenizer.get_vocab_size(), end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)

    def tokenise(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            ids, bounds = encoder.get().encode(Ragged.of_bytes(batch["text"]))
            yield batch["doc_id"], Ragged(ids.astype(id_dtype), bounds).each_with(
                end_id
            ).to_binary()

    def count_tokens(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_batches_by_bytes(batches, "ids", BATCH_BYTES):
            yield np.bincount(
                Ragged.of_packed(batch["ids"], id_dtype).values, minlength=vocab_size
            )

    def encode(batches: Batches) -> Iterator[tuple]:
        huffman = HuffmanCode(code_lengths)
        for batch in split_batches_by_bytes(batches, "ids", ENCODE_BATCH_IDS):
            ids = Ragged.of_packed(batch["ids"], id_dtype)
            codes, checkpoints = huffman.encode(ids, block_ids)
            yield batch[
                "doc_id"
            ], ids.lengths, checkpoints.to_binary(), codes.to_binary()

    folder = create_scratch_folder(spark)
    with scratch_scope():
        texts = docs.select(doc_id(), valid_utf8_text())
        tokens = materialize(map_batches(texts, tokenise, "doc_id long, ids binary"))
        code_lengths = compute_code_lengths(
            sum_arrays(tokens.select("ids"), count_tokens, [vocab_size]), max_code_bits
        )
        schema = "doc_id long, ids long, checkpoints binary, codes binary"
        return (
            with_serial_ids(map_batches(tokens, encode, schema), folder),
            code_lengths,
        )


def _group_batches_into_files(
    batches: Batches, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in split_batches_by_bytes(batches, "codes", min(file_bytes, BATCH_BYTES)):
        pending.append(batch)
        if sum(b.nbytes for b in pending) >= file_bytes:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _serialize_sections(
    batch: pa.RecordBatch, code_lengths: np.ndarray, block_ids: int
) -> list[bytes]:
    codes = Ragged.of_bytes(batch["codes"])
    checkpoints = Ragged.of_packed(batch["checkpoints"], CHECKPOINT_DTYPE).values
    doc_ids = batch["doc_id"]
    fields = [doc_ids.fill_null(0), doc_ids.is_valid(), batch["ids"], codes.lengths]
    documents = np.rec.fromarrays(fields, DOCUMENT_DTYPE)
    header = struct.pack(
        HEADER_FORMAT,
        MAGIC,
        len(code_lengths),
        block_ids,
        len(documents),
        len(checkpoints),
    )
    return [
        header,
        *(
            section.tobytes()
            for section in (code_lengths, documents, checkpoints, codes.values)
        ),
    ]


def _read_documents(file: pa.NativeFile) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield a file's document ids and token ids in batches with a bounded number of tokens."""

    def read_array(dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(file.read(dtype.itemsize * count), dtype, count)

    header = file.read(struct.calcsize(HEADER_FORMAT))
    magic, vocab_size, block_ids, document_count, block_count = struct.unpack(
        HEADER_FORMAT, header
    )
    if magic != MAGIC:
        raise ValueError("This is not a token file.")
    huffman = HuffmanCode(read_array(np.dtype("u1"), vocab_size))
    documents = read_array(DOCUMENT_DTYPE, document_count)
    blocks_per_doc = -(-documents["ids"].astype(np.int64) // block_ids)
    checkpoints = Ragged(
        read_array(CHECKPOINT_DTYPE, block_count), lengths_to_bounds(blocks_per_doc)
    )
    for start, stop in chunk_by_size(documents["ids"], DECODE_BATCH_IDS):
        chunk = documents[start:stop]
        bit_offsets = checkpoints.part(start, stop)
        id_bounds = lengths_to_bounds(chunk["ids"])
        byte_bounds = lengths_to_bounds(chunk["bytes"])
        ids = huffman.decode(
            read_array(np.dtype("u1"), byte_bounds[-1]).tobytes(),
            bit_offsets.values + 8 * byte_bounds[bit_offsets.owners()],
            np.diff(split_into_blocks(id_bounds, block_ids)),
        )
        yield pa.array(chunk["doc_id"].copy(), mask=~chunk["has_id"]), Ragged(
            ids, id_bounds
        )
