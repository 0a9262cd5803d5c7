import os
import random
from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pacewright.llm import bpe, queries
from pacewright.llm.rank_queue import NO_RANK, RankQueue
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns


def build_tiktoken_encoder(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return queries.read_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return build_tiktoken_encoder(
        {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_sample_digests_match_tiktoken(spark, sample_dir, expected_ids):
    expected = []
    for doc_id, text in (
        queries.read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    ):
        ids = expected_ids(text)
        digests = (
            sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_round_trip_preserves_edge_case_rows(spark, vocabulary, expected_ids):
    long_word = prose(1, 5000).replace(" ", "").replace(".", "")
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "it's  I'LL ''ve",
        long_word,
        "twice",
        "twice",
    ]
    docs_df = with_clashing_columns(documents(spark, texts, [None] * len(texts)))
    rows = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert [row.token_ids for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]
    assert all(
        row.n_tokens == len(row.token_ids) and row["a.b"] == "mine" for row in rows
    )


def test_empty_input(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()


def test_unknown_ids_decode_to_null(vocabulary):
    ids = pa.array([[64], None, [], [64, 60_000], [-1], [None]], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == [b"a", None, b"", None, None, None]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(" \n\t\xa0\u3000\x1c'stlrevA1٣é漢.-\U0001f600"), min_size=1))
def test_arbitrary_text_matches_tiktoken(vocabulary, expected_ids, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(30)}
    )
    tokens = [bytes([code]) for code in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    ranks = dict(zip(tokens, rng.sample(range(5000), len(tokens))))
    texts = [
        "".join(rng.choices("ab ", [9, 5, 1], k=rng.randint(0, 80))) for _ in range(40)
    ]
    encoded = bpe.Vocabulary(ranks).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(build_tiktoken_encoder(ranks), texts))


def test_rank_queue_pops_in_ascending_order():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, NO_RANK, 4096, 0, 64, 63]), np.arange(7))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, sorted(positions)))
    assert popped == [(0, [4]), (63, [6]), (64, [1, 5]), (4096, [3]), (299_999, [0])]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})
