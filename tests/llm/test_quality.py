"""Tests for rule-based quality filtering. The junk texts are deliberately corrupted synthetic prose."""

import re
import unicodedata
from collections import Counter, defaultdict
from math import log2, sqrt

import numpy as np
import pytest

from pacewright.llm import quality, queries, sql
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    run_duckdb,
    prose,
    with_clashing_columns,
)

CLEAN_TEXTS = [prose(seed, 20 + 9 * seed) for seed in range(40)]
JUNK_TEXTS = [
    " | ".join(prose(50).split()),
    "### ".join(prose(51).split()),
    prose(52).upper(),
    " ".join(word for word in prose(53, 400).split() if len(word) > 4),
    " ".join(str(7919 * n) for n in range(200)),
]


def test_sample_matches_sql_and_labels(spark, sample_dir):
    assessed = queries.quality_rules(spark, sample_dir)
    metrics = assessed.select("doc_id", *quality.METRIC_COLUMNS)
    assert_same_rows(
        collect_rows(metrics), run_duckdb(sql.QUALITY_MEASURES, sample_dir)
    )
    labeled = assessed.join(queries.read_corpus(spark, sample_dir, "labels"), "doc_id")
    agreement = labeled.where("NOT base_failed").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert agreement.first()[0] > 0.97


def test_handles_edge_case_texts_and_clashing_columns(spark):
    ngram = "a b c d e f g h i "
    repeated_lines = "x\n \n\nx\n \nx \nx"
    repetitive_texts = [
        "w " * 8,
        "w " * 9,
        f"{ngram}x {ngram}",
        repeated_lines,
        prose(1, 9000) * 2,
    ]
    boundary_texts = [
        ngram + " ".join(map(str, range(n))) + " " + ngram for n in (41, 42)
    ]
    docs = documents(spark, EDGE_CASE_TEXTS + repetitive_texts + boundary_texts)
    assessed = quality.assess_quality(with_clashing_columns(docs))
    metrics = assessed.select("doc_id", *quality.METRIC_COLUMNS)
    assert_same_rows(
        collect_rows(metrics), run_duckdb(sql.QUALITY_MEASURES, documents=docs)
    )
    assert assessed.where("kept").select("n_words", "n_repeat_words").collect() == [
        (60, 18)
    ]


def test_drops_junk_even_when_its_duplicates_outnumber_clean_texts(spark):
    texts = CLEAN_TEXTS + CLEAN_TEXTS[-3:] + JUNK_TEXTS + JUNK_TEXTS[3:4] * 200 + [None]
    langs = (
        ["en"] * len(CLEAN_TEXTS)
        + [None, "rare"]
        + ["en"] * (len(texts) - len(CLEAN_TEXTS) - 2)
    )
    docs = with_clashing_columns(
        documents(spark, texts, [None] * len(texts), lang=langs)
    )
    filtered = quality.drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert sorted(row.text for row in filtered.collect()) == sorted(
        CLEAN_TEXTS + CLEAN_TEXTS[-3:]
    )


def test_rare_language_is_not_rejected_for_its_script(spark):
    to_cyrillic = {
        code: code - ord("a") + 0x430 for code in range(ord("a"), ord("z") + 1)
    }
    cyrillic_texts = [
        text.translate(to_cyrillic) for text in (CLEAN_TEXTS[-1], JUNK_TEXTS[1])
    ]
    docs = documents(
        spark, cyrillic_texts + CLEAN_TEXTS, lang=["xx"] * 2 + ["en"] * len(CLEAN_TEXTS)
    )
    assert [row.kept for row in sorted(quality.assess_quality(docs).collect())[:2]] == [
        True,
        False,
    ]


def test_distances_are_jensen_shannon(spark):
    thresholds = quality.QualityThresholds(min_words=1)
    row = quality.assess_quality(documents(spark, ["a", "1"]), thresholds).first()
    # Each text falls entirely in one bin, and the reference distribution is split evenly between the two.
    distance = sqrt((log2(4 / 3) + log2(2 / 3) / 2 + 1 / 2) / 2)
    assert (row.char_distance, row.word_distance) == pytest.approx((distance, distance))
    assert row.kept


def test_rejects_junk_regardless_of_document_count_per_language(spark):
    doc_counts = {"alone": 0, "nine": 8, "ten": 9, None: 3, "many": 20}
    langs = [lang for lang, n in doc_counts.items() for _ in range(n)]
    docs = documents(
        spark,
        CLEAN_TEXTS + JUNK_TEXTS[3:4] * len(doc_counts),
        lang=[*langs, *doc_counts],
    )
    assert [row.kept for row in sorted(quality.assess_quality(docs).collect())] == [
        True
    ] * 40 + [False] * 5


def character_class(c):
    category = unicodedata.category(c)
    matches = (
        *(
            c in "#*$%&|<>",
            category == "Lu",
            (category in ("Ll", "Lo") or category[0] == "M") and c > "z",
        ),
        *(
            category[0] == "N",
            c in ".,;:!?'\"()-",
            "a" <= c <= "z",
            c in " \t\n\v\f\r",
            True,
        ),
    )
    return matches.index(True)


def jensen_shannon(p, q):
    terms = (
        x * log2(2 * x / (a + b))
        for a, b in zip(p, q, strict=True)
        for x in (a, b)
        if x
    )
    return sqrt(abs(sum(terms)) / 2)


def test_distances_and_filter_decisions_match_python_reference(spark, sample_dir):
    docs = queries.read_corpus(spark, sample_dir).selectExpr(
        "doc_id",
        "text",
        "CASE doc_id % 20 WHEN 0 THEN NULL WHEN 1 THEN 'xx' ELSE lang END AS lang",
    )
    assessed = {row.doc_id: row for row in quality.assess_quality(docs).collect()}
    rows = docs.collect()
    words = {row: re.findall(r"[^\x20\x09-\x0D]+", row.text) for row in rows}
    short_word_counts = defaultdict(Counter)
    profiles = {}
    examples = defaultdict(dict)
    for row in rows:
        short_word_counts[row.lang or row].update(
            word for word in words[row] if len(word.encode()) <= 4
        )
    for row in filter(words.get, rows):
        counts, doc_counts, actual = (
            short_word_counts[row.lang or row],
            Counter(words[row]),
            assessed[row.doc_id],
        )
        top_counts = [
            doc_counts[word] for word in sorted(counts, key=lambda w: (-counts[w], w))
        ] + [0] * 20
        word_freqs = (
            np.array([*top_counts[:20], doc_counts.total() - sum(top_counts[:20])])
            / doc_counts.total()
        )
        char_freqs = np.bincount([*map(character_class, row.text)], minlength=8) / len(
            row.text
        )
        profiles[row] = np.concatenate([char_freqs, word_freqs])
        if not actual.base_failed and 50 * actual.n_symbols <= actual.word_chars:
            examples[row.lang][row.text] = profiles[row]
    for row, profile in profiles.items():
        pooled = np.mean(
            [example for group in examples.values() for example in group.values()],
            axis=0,
        )
        if profile[[2, 5]].any():
            pooled[[2, 5]] = (
                pooled[[2, 5]].sum() * profile[[2, 5]] / profile[[2, 5]].sum()
            )
        baseline = np.mean(
            [pooled] * 5 + [*examples[row.lang].values()] * bool(row.lang), axis=0
        )
        char_dist, word_dist = (
            jensen_shannon(profile[bins], baseline[bins])
            for bins in (np.s_[:8], np.s_[8:])
        )
        actual = assessed[row.doc_id]
        n_chars = len(row.text)
        n_words = len(words[row])
        is_char_outlier = n_chars >= 80 and char_dist**2 > 0.17**2 + 24 / n_chars
        is_word_outlier = n_words >= 30 and word_dist**2 > 0.3**2 + 4.5 / n_words
        assert (actual.char_distance, actual.word_distance) == pytest.approx(
            (char_dist, word_dist)
        )
        assert actual.kept == (
            not (actual.base_failed or is_char_outlier or is_word_outlier)
        )


def test_plan_has_no_python_udfs(spark, monkeypatch, capsys):
    monkeypatch.setattr(quality, "stage", lambda df: df)
    quality.assess_quality(documents(spark, CLEAN_TEXTS[:2])).explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_empty_input(spark):
    assert quality.assess_quality(documents(spark, [])).isEmpty()
