"""Test the hidden Markov language model against brute-force path sums and on held-out text."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm import language_model
from barcast.llm.hmm import Chain, expected_counts, log10_likelihoods
from barcast.llm.language_model import score_texts, train_language_model
from barcast.llm.ragged import Ragged, lengths_to_bounds
from tests.llm.texts import (
    SYLLABLES,
    make_edge_case_rows,
    documents,
    generate_text,
    encode_utf8,
)

SEQUENCES = [[0, 2, 1], [3], [1, 1, 0, 3, 2], [2, 0]]


def tokens(text):
    return [*encode_utf8(text).lower().split(), b""]


def make_bilingual_docs(doc_ids):
    return [(n, generate_text(n, 120, SYLLABLES[n % 2 * 6 :][:6])) for n in doc_ids]


def test_forward_backward_matches_brute_force():
    dirichlet = np.random.default_rng(0).dirichlet
    chain = Chain(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3)
    )
    counts = Chain(*map(np.zeros_like, chain))
    likelihoods = []
    for symbols in SEQUENCES:
        paths = list(itertools.product(range(3), repeat=len(symbols)))
        path_probs = [
            chain.initial[path[0]]
            * math.prod(
                chain.transition[state_pair] for state_pair in itertools.pairwise(path)
            )
            * chain.emission[path, symbols].prod()
            for path in paths
        ]
        likelihoods.append(sum(path_probs))
        for path, weight in zip(paths, np.array(path_probs) / sum(path_probs)):
            counts.initial[path[0]] += weight
            np.add.at(counts.emission, (path, symbols), weight)
            for state_pair in itertools.pairwise(path):
                counts.transition[state_pair] += weight
    packed = Ragged(
        np.concatenate(SEQUENCES), lengths_to_bounds(list(map(len, SEQUENCES)))
    )
    np.testing.assert_allclose(log10_likelihoods(chain, packed), np.log10(likelihoods))
    np.testing.assert_allclose(
        expected_counts(chain, packed).to_table(), counts.to_table()
    )


def reference_score(model, counts, text):
    """Compute the log10 probability of `text` under the model, one token at a time."""
    lexicon, (state_probs, transition, emission) = model.lexicons.get(), model.chain
    words = Ragged.of_bytes(pa.array(tokens(text)))
    score = 0.0
    for token, symbol in zip(
        tokens(text), lexicon.symbols(words, lexicon.ranks(words))
    ):
        state_probs = state_probs * emission[:, symbol]
        if symbol >= lexicon.own:
            smoothed_total = (
                model.tokens_by_symbol[symbol] + model.types_by_symbol[symbol] + 1
            )
            state_probs *= (counts[token] + 1) / smoothed_total
        score += math.log10(state_probs.sum())
        state_probs = state_probs / state_probs.sum() @ transition
    return score


@pytest.mark.parametrize("lexicon_tokens", [1 << 18, 30])
def test_scores_use_all_token_counts(spark, monkeypatch, lexicon_tokens):
    monkeypatch.setattr(language_model, "LEXICON_TOKENS", lexicon_tokens)
    train_rows = make_edge_case_rows()[:-3] + [(20, f"{'x' * 99} " * 9)]
    eval_rows = make_edge_case_rows() + [(21, "x" * 99)]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    model = train_language_model(
        documents(spark, train_rows), states=3, iterations=2, own_symbols=9
    )
    expected = []
    for doc_id, text in eval_rows:
        token_counts = np.array([counts[token] for token in tokens(text)])
        base_score = np.log10(
            (token_counts + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        totals = len(token_counts), np.count_nonzero(token_counts), counts.total()
        expected.append(
            (doc_id or 0, *totals, base_score, reference_score(model, counts, text))
        )
    actual = score_texts(documents(spark, eval_rows), model).fillna(0).collect()
    np.testing.assert_allclose(sorted(actual), sorted(expected), rtol=1e-9)


def test_beats_unigram_baseline_on_held_out_bilingual_corpus(spark):
    model = train_language_model(
        documents(spark, make_bilingual_docs(range(300))), states=4
    )
    for row in score_texts(
        documents(spark, make_bilingual_docs(range(300, 320))), model
    ).collect():
        assert (row.score - row.base_score) / row.n_tokens > 0.8 * math.log10(2)


def test_empty_input(spark):
    model = train_language_model(documents(spark, []), iterations=1)
    assert score_texts(documents(spark, []), model).isEmpty()
    row = score_texts(documents(spark, [(1, "new")]), model).first()
    assert row[:5] == (1, 2, 0, 0, 0.0)
    assert row.score == pytest.approx(-2 * math.log10(language_model.SPELLING_CLASSES))
