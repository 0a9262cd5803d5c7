"""Tests for toxicity detection. The insults are made-up words inserted into synthetic prose."""

import random
import re
from itertools import batched, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacewright.llm import queries, toxicity
from pacewright.llm.crf import Posterior
from pacewright.sources.tables import resolve_table_path
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.made_up import make_df

INSULTS = ["blörk"] * 8 + [
    f"grex{a}{b}" for a, b in product(["a", "li", "he", "o"], "dmnptw")
]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def insulting(seed):
    rng = random.Random(seed)
    words = prose(seed).split()
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on noisy data.

    The data includes null and conflicting labels, and many near-duplicates of one toxic text
    that contain a harmless rare word.
    """
    near_duplicates = [f"{insulting(5)} Harmless harmless {n}" for n in range(100)]
    texts = [
        *map(prose, range(1000, 1200)),
        *map(insulting, range(30)),
        *near_duplicates,
        None,
    ]
    labels = [(n, int(n >= 200)) for n in range(len(texts))] + [
        (1, None),
        (None, 1),
        (200, 0),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    return toxicity.fit(docs, make_df(spark, LABELS_SCHEMA, labels))


def test_forward_backward_matches_brute_force():
    scores = np.random.default_rng(0).normal(0, 2, 11)
    coupling = 1.3
    is_first = np.isin(np.arange(11), [0, 4, 5])
    labelings = np.array(list(product([0, 1], repeat=11)))
    pairs = (labelings[:, :-1] * labelings[:, 1:] * ~is_first[1:]).sum(axis=1)
    weights = np.exp(labelings @ scores + coupling * pairs)
    posterior = Posterior(scores, coupling, is_first)
    assert posterior.marginals == pytest.approx(weights @ labelings / weights.sum())
    assert posterior.log_partition() == pytest.approx(np.log(weights.sum()))
    assert posterior.expected_pairs() == pytest.approx(weights @ pairs / weights.sum())


def reference_score(text, model):
    """Score a short text by building its features explicitly and enumerating all label sequences."""
    *weights, bias, coupling = model.tagger.parameters
    feature_weights = dict(zip(model.tagger.features.to_pylist(), weights, strict=True))
    words = re.findall(r"[^\W_]+", text.lower())
    scores = []
    for i, word in enumerate(words):
        features = [word, *(f"{word[:n]}*" for n in (4, 5, 6) if len(word) >= n)]
        features += [f"{word[:-n]}~" for n in (1, 2, 3, 4) if len(word) >= n + 3]
        features += [f"*{word[-4:]}"] * (len(word) >= 4)
        features += [f"{prev_word} _" for prev_word in words[:i][-1:]]
        features += [f"_ {next_word}" for next_word in words[i + 1 : i + 2]]
        scores.append(
            bias + sum(feature_weights.get(feature, 0) for feature in features)
        )
    labelings = np.array(list(product([0, 1], repeat=len(words))))
    odds = np.exp(
        labelings @ scores + coupling * (labelings[:, 1:] * labelings[:, :-1]).sum(1)
    )
    marginals = [p for p in odds @ labelings / odds.sum() if p > 0.01]
    top_marginals = sorted([*marginals, 0, 0, 0], reverse=True)[:3]
    return 1 / (1 + np.exp(-model.coefficients @ [1, *top_marginals]))


def test_document_scores_match_brute_force(spark, model):
    texts = ["", "Blörk!", "grexam grexot blörk grexlim"]
    texts += [
        " ".join(chunk) for n in (1, 90) for chunk in batched(insulting(n).split(), 10)
    ]
    for row in toxicity.score(documents(spark, texts), model).collect():
        assert row.score == pytest.approx(reference_score(row.text, model))


def test_spans_use_code_point_offsets_in_long_text(spark, model):
    text = f"\U0001f600 é {prose(7, 30_000)} “BLÖRK” and—grexhead, grexling."
    row = toxicity.score(documents(spark, [text]), model).first()
    assert row.predicted == 1
    assert [text[span.start : span.end] for span in row.spans] == [
        "BLÖRK",
        "grexhead, grexling",
    ]


def test_keeps_clean_and_edge_case_texts_with_all_columns(spark, model):
    clean = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(8, 30_000),
        f"{prose(9)} harmless harmless harmless",
    ]
    texts = clean + [insulting(77), f"{prose(10)} grexers and grexers"]
    docs = with_clashing_columns(documents(spark, texts, [None] * len(texts)))
    scored = toxicity.score(docs, model).collect()
    assert [row.predicted for row in scored] == [0] * len(clean) + [1, 1]
    assert all(0 < row.score < 1 for row in scored)
    assert toxicity.drop_toxic(docs, model).collect() == docs.collect()[: len(clean)]


def test_score_equal_to_threshold_is_toxic(spark, model):
    docs = documents(spark, [""])
    score = toxicity.score(docs, model).first().score
    assert toxicity.score(docs, model, threshold=score).first().predicted == 1


def test_empty_documents_and_labels(spark):
    untrained = toxicity.fit(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert toxicity.score(documents(spark, []), untrained).isEmpty()
    assert (
        toxicity.score(documents(spark, [insulting(1)]), untrained).first().predicted
        == 0
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    scored = queries.toxicity_scores(spark, data_dir)
    labeled = scored.join(queries.read_corpus(spark, data_dir, "labels"), "doc_id")
    rates = labeled.filter("held_out").groupBy("toxic").avg("predicted")
    (_, false_positive_rate), (_, recall) = sorted(rates.collect())
    assert recall >= 0.7 and false_positive_rate <= 0.01

    flipped = labeled.select(
        "doc_id", F.expr("if(held_out, 1 - toxic, toxic) AS toxic")
    )
    flipped.write.parquet(resolve_table_path(tmp_path, "labels"))
    Path(resolve_table_path(tmp_path, "documents")).symlink_to(
        resolve_table_path(data_dir, "documents")
    )
    assert_same_rows(
        collect_rows(queries.toxicity_scores(spark, str(tmp_path))),
        collect_rows(scored),
    )
