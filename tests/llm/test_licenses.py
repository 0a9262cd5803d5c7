import random

import pytest

from pacewright.llm import queries, sql
from pacewright.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    run_duckdb,
    prose,
    with_clashing_columns,
)


def test_sample_phrases_match_sql(spark, sample_dir):
    scanned_df = queries.license_scan(spark, sample_dir).drop("labels", "score")
    assert_same_rows(
        collect_rows(scanned_df), run_duckdb(sql.LICENSE_PHRASES, sample_dir)
    )


def test_handles_edge_case_texts_and_column_collisions(spark):
    license_mentions = [
        "MIT-License, mit_license",
        "ends in mit",
        "license émit license",
        "general public",
    ]
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, *license_mentions, prose(1, 3000) + " Apache\n\nLicense"],
    )
    scanned_df = scan_licenses(with_clashing_columns(docs_df)).drop(
        "labels", "score", "matches"
    )
    assert_same_rows(
        collect_rows(scanned_df), run_duckdb(sql.LICENSE_PHRASES, documents=docs_df)
    )


def test_detects_reworded_notices_without_matching_related_licenses(spark):
    reworded_notice = (
        "# Redistribution and use in source and object forms, with or without\n"
        "# modification, are permitted provided that the following conditions are met:"
    )
    text_with_notice = f"{prose(1, 900)} {reworded_notice} {prose(2)}"
    texts = [text_with_notice, "Under CC BY-NC 4.0. MIT license", prose(3), None]
    docs_df = documents(spark, texts + texts[:1], [1, 2, None, 4, 1])
    assert scan_licenses(docs_df).orderBy("doc_id").select(
        "labels", "score"
    ).collect() == [
        ("", 0),
        ("bsd", 0.9),
        ("bsd", 0.9),
        ("cc-by-nc,mit", 1),
        ("", 0),
    ]


@pytest.mark.parametrize("tenths", [3, 6, 10])
def test_candidate_filters_have_no_false_negatives(spark, tenths):
    rng = random.Random(tenths)
    notices = [
        rng.choices("abcdef", [8, 4, 2, 1, 1, 1], k=n) for n in (2, 4, 6, 9, 11, 11)
    ]
    texts = [rng.choices("abcdefgh", k=rng.randint(0, 70)) for _ in range(60)]
    expected = set()
    for doc_id, words in enumerate(texts):
        for start in range(0, len(words), 11):
            block_bigrams = set(zip(words[start : start + 22], words[start + 1 :]))
            for template_id, bigrams in enumerate(
                set(zip(notice, notice[1:])) for notice in notices
            ):
                if 10 * len(bigrams & block_bigrams) >= tenths * len(bigrams):
                    expected.add(
                        (
                            doc_id,
                            start,
                            template_id,
                            "x",
                            len(bigrams & block_bigrams) / len(bigrams),
                        )
                    )
    scanned_df = scan_licenses(
        documents(spark, [" ".join(words) for words in texts]),
        templates=[("x", " ".join(notice)) for notice in notices],
        containment=tenths / 10,
    )
    assert expected
    assert sorted(
        scanned_df.selectExpr("doc_id", "inline(matches)").collect()
    ) == sorted(expected)


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
