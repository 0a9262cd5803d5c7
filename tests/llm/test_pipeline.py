from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest

import corpus_pipeline
from pacewright.llm import queries
from pacewright.sources.folders import stage
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns


def test_every_stage_takes_effect(spark, sample_dir, monkeypatch):
    # The smallest sample has too few toxic documents for the model to learn any features.
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    docs = queries.read_corpus(spark, data_dir)
    results = [docs]

    def stage_and_record(df):
        results.append(stage(df))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "stage", stage_and_record)
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    assert all(result.schema == docs.schema for result in results)
    raw, high_quality, non_toxic, deduplicated, mixed = (
        Counter(result.collect()) for result in results
    )
    assert raw > high_quality > non_toxic > deduplicated
    assert len({row.text for row in deduplicated}) == deduplicated.total()
    assert set(mixed) < set(deduplicated) and set(mixed.values()) == {1, 2, 3}
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == {
        (row.doc_id, sha256(row.text.encode()).hexdigest()): n
        for row, n in mixed.items()
    }


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [8, 8, None, 9]),
        ("toxicity", [*range(8), 8, 8, None, 9]),
        ("simhash_dedup", [0, *range(3, 8), 8, None, 9]),
        ("source_mix", [*range(3, 8), 8, 8, None, 9]),
        ("bpe_encoding", [*range(8), 8, 8, None, 9]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, sample_dir, name, ids):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2), prose(3, 20_000)]
    nulls = [None] * len(texts)
    docs = documents(spark, texts, [*range(8), 8, 8, None, 9], lang=nulls, source=nulls)
    docs = with_clashing_columns(docs)
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    result = stage(stage_fn(spark, docs, sample_dir))
    assert Counter(row.doc_id for row in result.collect()) == Counter(ids)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.columns == docs.columns and set(result.collect()) <= set(
            docs.collect()
        )
    assert stage(stage_fn(spark, docs.limit(0), sample_dir)).isEmpty()
