"""Jobs that run the text operators on a directory of tables, each returning a full report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import bpe, packing, token_files, vector_search, warc
from barcast.llm.exact_dedup import find_exact_duplicates
from barcast.llm.importance import SamplingConfig, importance_sample
from barcast.llm.inputs import (
    RANKS_FILE,
    TOKENIZER_FILE,
    resolve_tokenizer,
    read_quality_targets,
    read_table,
)
from barcast.llm.language_model import score_texts, train_language_model
from barcast.llm.simhash import find_near_duplicates
from barcast.llm.substring_dedup import find_duplicate_substrings
from barcast.scratch import create_scratch_folder

PACKING_END_ID = 2
STORAGE_END_ID = 0
FOLDS, HELD_OUT_FOLD = 7, 2
QUERY_STRIDE, NEIGHBOURS = 50, 5


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's case-insensitive exact duplicate group and which member is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component of near duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    tokenizer = resolve_tokenizer(RANKS_FILE, tokenizer_dir)
    encoded = bpe.encode_texts(
        read_table(spark, data_dir, "documents"), tokenizer, round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("stops", F.lit(-1)), F.lit(0)).alias(
            "n_characters"
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six of seven folds and return every document's log probability."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    scores = score_texts(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer(TOKENIZER_FILE, tokenizer_dir), PACKING_END_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def quality_sample(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Return each document's importance weight and sample flag, targeting high-quality text."""
    docs = read_table(spark, data_dir, "documents")
    return importance_sample(
        docs, read_quality_targets(spark, data_dir), SamplingConfig(size)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in long duplicate substrings and a digest of the rest."""
    return find_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive and read each one back through the capture index."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = output or create_scratch_folder(spark)
    warc.write_archive(pages, archive_dir)
    return warc.read_captures(warc.build_capture_keys(pages), archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Return the top `k` neighbours of every fiftieth embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = vector_search.quantise(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )
    index = vector_search.build_index(vector_search.quantise(embeddings))
    return vector_search.search(index, queries, k)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as Huffman-coded token files, then read them back and summarise them."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = output or create_scratch_folder(spark)
    tokenizer = resolve_tokenizer(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(docs, output_dir, tokenizer, STORAGE_END_ID)
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
