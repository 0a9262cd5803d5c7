import math
import re
import unicodedata

import numpy as np
import pytest

from pacewright.llm import quality_classifier, queries
from pacewright.llm.rule_ensemble import fit_rules
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.made_up import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed):
    """Return deliberately corrupted synthetic prose: all caps, repeated words, lists or symbol noise."""
    words = prose(seed, 40 + seed % 50).split()
    variants = (
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
        " | ".join(word for word in words if len(word) > 4),
        "### ".join(words),
    )
    return variants[seed // 3 % 4]


def make_labeled_corpus(spark, seeds):
    texts = [prose(seed, 40 + seed % 50) if seed % 3 else junk(seed) for seed in seeds]
    labels = make_df(
        spark, LABELS_SCHEMA, [(seed, int(seed % 3 > 0)) for seed in seeds]
    )
    return documents(spark, texts, seeds), labels


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line.strip(" ") for line in (text or "").replace("\r", "").split("\n")]
    lines = list(filter(None, lines))
    chars = "".join(words)

    def mean_of(items, func):
        return sum(map(func, items)) / max(len(items), 1)

    def get_category(character):
        return unicodedata.category(character)

    return {
        "n_words": float(len(words)),
        "word_length": mean_of(words, len),
        "short_words": mean_of(words, lambda word: len(word.encode()) <= 3),
        "word_variety": math.log(2 + len(set(words))) / math.log(2 + len(words)),
        "stutter": mean_of(
            range(len(words)), lambda i: i > 0 and words[i] == words[i - 1]
        ),
        "capitals": mean_of(chars, lambda c: get_category(c) == "Lu"),
        "digits": mean_of(chars, lambda c: get_category(c)[0] == "N"),
        "stops": mean_of(chars, ".,;:".__contains__),
        "exclamations": mean_of(chars, "!?".__contains__),
        "symbols": mean_of(
            chars, lambda c: get_category(c)[0] == "S" or c in "#*%&@_\\"
        ),
        "line_words": len(words) / max(len(lines), 1),
        "repeated_lines": (len(lines) - len(set(lines))) / max(len(lines), 1),
        "ended_lines": mean_of(lines, lambda line: line[-1] in ".!?"),
    }


def matches_rule(rule, features):
    return all(lower < features[name] <= upper for name, lower, upper in rule)


def reference_probability(model, features):
    log_odds = model.intercept + sum(
        w for rule, w in model.weights.items() if matches_rule(rule, features)
    )
    return 1 / (1 + math.exp(-log_odds))


@pytest.fixture(scope="module")
def model(spark):
    return quality_classifier.fit(*make_labeled_corpus(spark, range(240)))


def test_classifies_held_out_junk_and_prose(spark, model):
    docs, _ = make_labeled_corpus(spark, range(1000, 1120))
    scored = quality_classifier.score(docs, model).collect()
    assert [row.predicted for row in scored] == [
        int(row.doc_id % 3 > 0) for row in scored
    ]


def test_statistics_and_compiled_rules_match_python_reference(spark, model, capsys):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *map(junk, range(0, 12, 3)),
        prose(1, 20_000),
        "A 1.\r\n\nA 1. \n€",
    ]
    docs = with_clashing_columns(documents(spark, texts, [None] * len(texts)))
    stats = quality_classifier.with_text_statistics(docs).select(
        "text", *quality_classifier.STATISTICS
    )
    assert_same_rows(
        collect_rows(stats), [{"text": t} | reference_statistics(t) for t in texts]
    )

    scored = quality_classifier.score(docs, model)
    assert scored.columns == [*docs.drop("score").columns, "score", "predicted"]
    for row in collect_rows(scored):
        expected = reference_probability(model, reference_statistics(row["text"]))
        assert row["score"] == pytest.approx(expected) and row["n_words"] == "mine"
    scored.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_lasso_is_sparse_and_meets_optimality_conditions(spark):
    rng = np.random.default_rng(0)
    points = rng.random((3000, 3))
    true_labels = (points[:, 0] > 0.3) & (points[:, 1] < 0.6)
    labels = true_labels ^ (rng.random(len(points)) < 0.05)
    rows = [
        (*point, int(label))
        for point, label in zip(points.tolist(), labels, strict=True)
    ]
    examples = make_df(spark, "x double, y double, noise double, label int", rows)
    fitted = fit_rules(examples, ["x", "y", "noise"], penalty=8.0)
    assert 0 < len(fitted.weights) < 30 and "x >" in str(fitted).splitlines()[1]

    feature_rows = [
        dict(zip(("x", "y", "noise"), point, strict=True)) for point in points
    ]
    p = np.array([reference_probability(fitted, features) for features in feature_rows])
    assert ((p > 0.5) == true_labels).mean() > 0.98
    for rule, weight in fitted.weights.items():
        gradient = (labels - p) @ [
            matches_rule(rule, features) for features in feature_rows
        ]
        assert gradient == pytest.approx(math.copysign(8.0, weight), abs=1.0)


def test_rules_are_independent_of_partitioning_and_duplicates(spark, model):
    docs, labels = make_labeled_corpus(spark, range(240))
    refitted = quality_classifier.fit(
        docs.union(docs.limit(9)).repartition(7), labels.union(labels)
    )
    feature_rows = [reference_statistics(text) for text in (prose(5), junk(3), "")]
    for row in feature_rows:
        assert reference_probability(refitted, row) == pytest.approx(
            reference_probability(model, row), 1e-3
        )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 1 / 2),
        ([(0, None), (None, 0), (1, 7)], 1 / 2),
        ([(0, 1), (1, 1)], 3 / 4),
        ([(0, 1), (0, 0)], 1 / 3),
    ],
)
def test_scores_are_constant_without_both_classes(spark, labels, expected):
    docs = documents(spark, ["one", "two words", None])
    fitted = quality_classifier.fit(docs, make_df(spark, LABELS_SCHEMA, labels))
    scores = [row.score for row in quality_classifier.score(docs, fitted).collect()]
    assert scores == pytest.approx([expected] * 3)
    assert quality_classifier.score(docs.limit(0), fitted).isEmpty()


def test_sample_predictions_are_accurate_on_held_out_labels(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir)
    assert scored.count() == queries.read_corpus(spark, sample_dir).count()
    labeled = scored.join(queries.read_corpus(spark, sample_dir, "labels"), "doc_id")
    rates = labeled.filter("held_out").groupBy("quality").avg("predicted")
    (_, false_positive_rate), (_, recall) = sorted(rates.collect())
    assert false_positive_rate <= 0.34 and recall >= 0.95
