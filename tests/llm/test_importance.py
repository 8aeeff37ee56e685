"""Test importance resampling: held-out accuracy and the Gumbel top-k sampling distribution."""

import math
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barcast.llm.importance import (
    SamplingConfig,
    fit_log_ratios,
    importance_sample,
    filter_by_importance,
)
from barcast.llm.inputs import read_quality_targets, read_table
from barcast.scratch import materialize
from tests.building import table
from tests.llm.texts import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    encode_utf8,
    with_conflicting_columns,
)

FIRST_DUPLICATE_ID = 10**12


def make_targets(spark, *ids):
    return with_conflicting_columns(table(spark, "doc_id long", zip(ids)))


def make_skewed_documents(spark, data_dir, make_duplicate):
    """Add unlabelled duplicates of one high-quality document until they are a third of all rows.

    Return the skewed DataFrame and the text of that document.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    target_docs = docs.join(read_quality_targets(spark, data_dir), "doc_id")
    text = (
        target_docs.filter("length(text) BETWEEN 800 AND 1500")
        .orderBy("doc_id")
        .first()
        .text
    )
    duplicates = [
        (FIRST_DUPLICATE_ID + n, make_duplicate(text, n))
        for n in range(docs.count() // 2)
    ]
    return documents(spark, [*docs.collect(), *duplicates]), text


def test_held_out_labels_are_recovered(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    sample = importance_sample(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    held_out = sample.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97
    assert keep_rates[0] < 0.1


def test_heavily_duplicated_quality_text_passes_filter_and_dedups_to_one_row(
    spark, medium_dir
):
    docs, text = make_skewed_documents(spark, medium_dir, lambda text, n: text)
    is_duplicate = F.col("text") == text
    filtered = materialize(corpus_pipeline.filter_quality(spark, docs, medium_dir))
    assert filtered.filter(is_duplicate).count() == docs.filter(is_duplicate).count()
    assert (
        corpus_pipeline.dedup_exact(spark, filtered, medium_dir)
        .filter(is_duplicate)
        .count()
        == 1
    )


def test_near_duplicates_do_not_penalize_quality_text(spark, medium_dir):
    # The edits are synthetic: move three words and append a number.
    def make_near_duplicate(text, n):
        words, rng = text.split(), random.Random(n)
        for _ in range(3):
            words.insert(
                rng.randrange(len(words)), words.pop(rng.randrange(len(words)))
            )
        return " ".join([*words, str(n)])

    docs, _ = make_skewed_documents(spark, medium_dir, make_near_duplicate)
    is_duplicate = F.col("doc_id") >= FIRST_DUPLICATE_ID
    filtered = filter_by_importance(docs, read_quality_targets(spark, medium_dir))
    assert filtered.filter(is_duplicate).count() == docs.filter(is_duplicate).count()


@pytest.mark.parametrize("labelled_copies", [[], range(100, 120)])
def test_duplicates_do_not_change_log_ratios(spark, labelled_copies):
    def fit_ratios(rows, *ids):
        return fit_log_ratios(
            documents(spark, rows), make_targets(spark, *ids), SamplingConfig()
        )

    rows = [(n, generate_text(n, 100)) for n in range(20)]
    target_text, other_text = rows[0][1], rows[-1][1]
    duplicates = [
        *((n, target_text) for n in range(100, 130)),
        (130, target_text.replace("a", "A")),
    ]
    duplicates += [(131, other_text), (None, other_text), *[rows[1], rows[-2]] * 3]
    assert (
        fit_ratios(rows + duplicates, *range(10), *labelled_copies)
        == fit_ratios(rows, *range(10))
    ).all()


def test_sampling_probability_is_proportional_to_weight(spark):
    docs = documents(spark, [(n, "plum" if n % 2 else "Pear") for n in range(40_000)])
    targets = make_targets(spark, *(n for n in range(40_000) if n % 2))
    sampled = importance_sample(
        docs, targets, SamplingConfig(1500, example_words=1)
    ).filter("kept")
    (low, n_low), (high, n_high) = sorted(
        sampled.groupBy("log_weight").count().collect()
    )
    assert n_low + n_high == 1500
    assert high - low > 1
    assert math.log(n_high / n_low) == pytest.approx(high - low, abs=0.2)


def test_edge_case_ranks_are_independent_of_partitioning(spark):
    docs = documents(spark, make_edge_case_rows())
    targets = make_targets(spark, 5, 5, 11, None, 404)
    sample = importance_sample(docs, targets, SamplingConfig(6))
    assert to_multiset(sample) == to_multiset(
        importance_sample(docs.coalesce(1), targets, SamplingConfig(6))
    )
    rows = sample.collect()
    assert to_multiset(r[:2] for r in rows) == to_multiset(
        (n, len(encode_utf8(t).split())) for n, t in make_edge_case_rows()
    )
    assert sorted(r.sample_rank for r in rows if r.n_words) == list(
        range(1, len(rows) - 2)
    )
    assert all(r.kept == (r.n_words > 0 and r.sample_rank <= 6) for r in rows)


def test_keeps_all_non_blank_texts_without_targets(spark):
    docs = documents(spark, make_edge_case_rows())
    assert to_multiset(filter_by_importance(docs, make_targets(spark))) == to_multiset(
        docs.filter(F.col("text").rlike(r"\S"))
    )


def test_empty_input(spark):
    assert importance_sample(documents(spark, []), make_targets(spark, 1)).isEmpty()
