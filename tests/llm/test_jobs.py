"""End-to-end tests for the text jobs and the corpus pipeline."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from barcast.crosscheck import build_crosscheck_sql
from barcast.llm import jobs
from barcast.scratch import materialize
from tests.building import collect_column, table
from tests.comparing import assert_same_rows
from tests.llm.texts import documents, generate_text

PASSAGE = generate_text(-1, 70)
CLEAN_DOCS = {n: generate_text(n, 300) for n in range(60)}
# Deliberately injected low-quality texts, duplicates and a shared passage.
PLANTED_DOCS = {
    **{
        100 + n: "!! ".join(generate_text(100 + n, 200).upper().split())
        for n in range(10)
    },
    110: None,
    111: "",
    120: CLEAN_DOCS[0].replace("a", "A", 1),
    121: f"{CLEAN_DOCS[1]}\n",
    122: f"{generate_text(122, 300)} <{PASSAGE}> {generate_text(222, 50)}",
    123: f"{generate_text(123, 300)} [{PASSAGE}] {generate_text(223, 50)}",
}


def write_input_tables(spark, data_dir, rows):
    documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [*((n, 1) for n in range(40)), (100, 0), (101, None), (None, 1)]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.mark.parametrize(
    "job", [jobs.exact_copy_groups, jobs.archived_pages, jobs.nearest_vectors]
)
def test_job_matches_reference_sql(spark, medium_dir, job):
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{medium_dir}/{name}.parquet'"
        )
    assert_same_rows(
        job(spark, medium_dir).toArrow(),
        pa.table(connection.sql(build_crosscheck_sql(job))),
    )


def test_token_counts_agree_between_jobs(spark, data_dir):
    encoded = collect_column(jobs.bpe_round_trip(spark, data_dir), "n_tokens", "doc_id")
    stored = collect_column(
        jobs.stored_token_ids(spark, data_dir), "n_tokens", "doc_id"
    )
    packed = jobs.packed_pieces(spark, data_dir).groupBy("doc_id").sum("length")
    assert (
        [count + 1 for count in encoded]
        == stored
        == collect_column(packed, "sum(length)", "doc_id")
    )


def test_job_output_for_null_and_repetitive_texts(spark, tmp_path, plain_ids):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def collect_rows(job):
        return sorted(map(tuple, job(spark, str(tmp_path)).collect()))

    text = f"<{PASSAGE}|{PASSAGE}>"
    write_input_tables(spark, tmp_path, [(1, None), (2, text)])
    ids, n_bytes = plain_ids(text), len(text.encode())
    assert collect_rows(jobs.repeated_passages) == [
        (1, 0, 0, 0, digest("")),
        (2, n_bytes, n_bytes - 3, 2, digest("<|>")),
    ]
    assert collect_rows(jobs.bpe_round_trip) == [
        (1, 0, digest(""), digest(""), 0),
        (2, len(ids), digest(" ".join(map(str, ids))), digest(text), len(text)),
    ]
    assert collect_rows(jobs.stored_token_ids) == [
        (1, 0, 1, zlib.crc32(bytes(4))),
        (2, 1, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4"))),
    ]


def test_language_model_beats_unigram_baseline_on_held_out_fold(spark, medium_dir):
    scores = jobs.language_model_scores(spark, medium_dir)
    training, held_out = scores.groupBy("held_out").sum().orderBy("held_out").collect()
    assert (
        training["sum(n_known)"]
        == training["sum(n_tokens)"]
        == scores.first().train_tokens
    )
    assert held_out["sum(score)"] > 0.95 * held_out["sum(base_score)"]


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    rows = [
        *CLEAN_DOCS.items(),
        *PLANTED_DOCS.items(),
        (2, CLEAN_DOCS[2]),
        (None, generate_text(999, 20_000)),
    ]
    docs = write_input_tables(spark, tmp_path, rows)
    texts = dict(rows)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(100, 112), [0], [121], []]
    ):
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        previous_texts, texts, docs = (
            texts,
            dict(result.select("doc_id", "text").collect()),
            result,
        )
        assert previous_texts.keys() - texts.keys() == set(dropped_ids)
    assert texts == {n: text.replace(PASSAGE, "") for n, text in previous_texts.items()}
    assert docs.filter("n_chars = length(text)").count() == len(texts)
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == set(texts)


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_input_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
