"""Tests for persisting quality rules and explaining their scores."""

from math import exp, inf

import pytest

from pacewright.llm import quality_classifier, queries
from pacewright.llm.rule_ensemble import RuleEnsemble
from pacewright.sources.tables import resolve_table_path
from tests.comparison import collect_rows
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns

SHORT_TEXT_RULE = (("n_words", -inf, 2.0),)
NUMERIC_TEXT_RULE = (("digits", 0.5, inf), ("n_words", 0.0, inf))
MODEL = RuleEnsemble(0.5, {SHORT_TEXT_RULE: -1.0, NUMERIC_TEXT_RULE: -2.5})


def test_reasons_list_matching_rules_by_ascending_weight(spark):
    docs = documents(spark, ["one two three", "12 34", None, *EDGE_CASE_TEXTS])
    rows = (
        quality_classifier.explain(with_clashing_columns(docs), MODEL)
        .sort("doc_id")
        .collect()
    )
    assert [[reason.weight for reason in row.reasons] for row in rows[:3]] == [
        [],
        [-2.5, -1],
        [-1],
    ]
    assert rows[2].reasons[0].rule == "n_words <= 2.0D" and len(rows) == 3 + len(
        EDGE_CASE_TEXTS
    )
    assert quality_classifier.explain(docs, RuleEnsemble(0.0, {})).first()[-2:] == (
        0.5,
        [],
    )
    assert quality_classifier.explain(docs.limit(0), MODEL).isEmpty()


def test_model_round_trips_and_never_overwrites_existing_file(folder):
    MODEL.write(folder / "rules.json")
    assert RuleEnsemble.read(folder / "rules.json") == MODEL
    with pytest.raises(FileExistsError):
        MODEL.write(folder / "rules.json")
    RuleEnsemble(0.0, {(("1 + 1", 0.0, 1.0),): 1.0}).write(folder / "other.json")
    with pytest.raises(ValueError, match="other than a column"):
        RuleEnsemble.read(folder / "other.json")


def test_saved_model_scores_unlabeled_corpus(spark, sample_dir, tmp_path, folder):
    model_file = folder / "rules.json"
    queries.read_corpus(spark, sample_dir).write.parquet(
        resolve_table_path(tmp_path, "documents")
    )
    trained_rows, reloaded_rows = (
        collect_rows(
            queries.quality_reasons(spark, data_dir, model_file=model_file.path).sort(
                "doc_id"
            )
        )
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert trained_rows == reloaded_rows and any(
        row["reasons"] for row in reloaded_rows
    )
    intercept = RuleEnsemble.read(model_file).intercept
    for row in reloaded_rows:
        log_odds = intercept + sum(reason["weight"] for reason in row["reasons"])
        assert row["score"] == pytest.approx(1 / (1 + exp(-log_odds)))
