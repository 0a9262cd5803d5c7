from hashlib import sha256
from itertools import batched

import pytest
from pyspark.sql import functions as F

from pacewright.llm import merkle, queries
from pacewright.sources.tables import resolve_table_path
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

PROOF_SCHEMA = "array<struct<slot: int, siblings: array<string>>>"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row):
    values = (row[name] for name in merkle.DEFAULT_FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def tree(nodes, arity):
    """Build a Merkle tree and return its root and the inclusion proof for each input node."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for proof, pos in zip(proofs, positions, strict=True):
            group, slot = groups[pos // arity], pos % arity
            proof.append(
                {"slot": slot, "siblings": [*group[:slot], *group[slot + 1 :]]}
            )
        nodes, positions = [digest(*group) for group in groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], proofs


def reference_entries(rows, arity=8):
    langs = sorted(
        {row["lang"] for row in rows}, key=lambda x: (x is not None, (x or "").encode())
    )
    subtrees = []
    for lang in langs:
        leaves = [
            (row["doc_id"], hash_leaf(row)) for row in rows if row["lang"] == lang
        ]
        leaves.sort(key=lambda entry: (entry[0] is not None, entry[0] or 0, entry[1]))
        subtrees.append((leaves, *tree([leaf for _, leaf in leaves], arity)))
    root, subroot_proofs = tree([subroot for _, subroot, _ in subtrees], arity)
    return [
        {
            "doc_id": doc_id,
            "leaf": leaf,
            "subroot": subroot,
            "root": root,
            "proof": proof + subroot_proof,
        }
        for (leaves, subroot, proofs), subroot_proof in zip(
            subtrees, subroot_proofs, strict=True
        )
        for (doc_id, leaf), proof in zip(leaves, proofs, strict=True)
    ]


def with_char_count(docs):
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def assert_matches_reference_tree(docs, arity):
    entries = collect_rows(merkle.build_manifest(docs, arity=arity).entries())
    assert sorted(entries, key=repr) == sorted(
        reference_entries(collect_rows(docs), arity), key=repr
    )


def test_sample_matches_reference_tree_and_verifies_after_round_trip(
    spark, sample_dir, tmp_path
):
    options = {"manifest_dir": str(tmp_path / "manifest")}
    expected = reference_entries(collect_rows(queries.read_corpus(spark, sample_dir)))
    assert_same_rows(
        collect_rows(queries.dataset_manifest(spark, sample_dir, **options)), expected
    )
    checked = collect_rows(queries.manifest_check(spark, sample_dir, **options))
    assert len(checked) == len(expected) and all(row["verified"] for row in checked)


@pytest.mark.usefixtures("many_partitions", "tiny_shards")
@pytest.mark.parametrize("arity", [2, 3, 8])
def test_handles_edge_case_rows_hot_keys_and_unpaired_last_nodes(spark, arity):
    langs = [None, "", "\U0001f600", "～", "de", "de", None, "fr"] + ["en"] * 65
    texts = [*EDGE_CASE_TEXTS, *["copy"] * 30, *map(prose, range(35))]
    ids = [*range(8), *[20] * 30, None, None, -1, 20, 2**62, *range(100, 130)]
    docs = documents(spark, texts, ids, lang=langs, source=[None, ""] + ["web"] * 71)
    assert_matches_reference_tree(with_clashing_columns(with_char_count(docs)), arity)


def test_single_leaf_is_the_root(spark):
    manifest = merkle.build_manifest(with_char_count(documents(spark, ["only"])))
    (entry,) = collect_rows(manifest.entries())
    assert entry["leaf"] == entry["subroot"] == manifest.root() and entry["proof"] == []


def test_verify_distinguishes_changed_missing_and_added_rows(spark):
    original = with_char_count(
        documents(spark, [*"abcde", None], [0, 1, 2, 3, 3, None])
    )
    modified = with_char_count(
        documents(spark, [*"aBdez", None], [0, 1, 3, 3, 9, None])
    )
    results = (
        merkle.build_manifest(original)
        .verify(modified)
        .selectExpr("doc_id", "leaf IS NOT NULL", "folded_root IS NOT NULL", "verified")
    )
    assert results.orderBy("doc_id").collect() == [
        (None, True, True, True),
        (0, True, True, True),
        (1, True, True, False),
        (2, True, False, False),
        (3, True, True, True),
        (3, True, True, True),
        (9, False, False, False),
    ]


def test_changes_count_edits_moves_and_added_duplicates(spark, tmp_path):
    langs = ["fr", "en", "en", "en", "en", None]
    manifest_dir = str(tmp_path / "manifest")
    old_docs = documents(spark, [*"abcde", None], [0, 1, 2, 3, 4, None], lang=langs)
    merkle.build_manifest(with_char_count(old_docs)).write(manifest_dir)
    new_docs = documents(spark, [*"aBddze"], [0, 1, 3, 3, 9, 4], lang=langs)
    with_char_count(new_docs).write.parquet(resolve_table_path(tmp_path, "documents"))
    changes = queries.manifest_changes(spark, str(tmp_path), manifest_dir=manifest_dir)
    expected = [(None, 0, 1), (1, 1, 1), (2, 0, 1), (3, 1, 0), (4, 1, 1), (9, 1, 0)]
    assert changes.orderBy("doc_id").collect() == expected
    manifest = merkle.Manifest.read(spark, manifest_dir)
    assert manifest.changes_since(manifest).isEmpty()


def test_subset_is_verified_by_inclusion_proofs_without_shuffle(
    spark, tmp_path, capsys
):
    texts = [*EDGE_CASE_TEXTS, *["copy"] * 9, *map(prose, range(4))]
    ids = [None, *range(1, len(EDGE_CASE_TEXTS)), *[20] * 9, *range(30, 34)]
    docs = with_char_count(
        documents(spark, texts, ids, lang=[None, "de", *["en"] * (len(texts) - 2)])
    )
    manifest_dir = str(tmp_path / "manifest")
    root = reference_entries(collect_rows(docs))[0]["root"]
    merkle.build_manifest(docs).write(manifest_dir)
    subset = docs.filter("NOT doc_id <=> 30").withColumn(
        "text", F.expr("if(doc_id = 31, '', text)")
    )
    subset = subset.union(
        with_char_count(documents(spark, ["added"], [99]))
    ).withColumn("leaf", F.lit(1))
    subset.withColumn("proof", F.lit("stale")).write.parquet(
        resolve_table_path(tmp_path, "documents")
    )
    certified = queries.certified_documents(
        spark, str(tmp_path), manifest_dir=manifest_dir
    )
    certified.write.parquet(resolve_table_path(tmp_path / "sent", "documents"))
    received = queries.read_corpus(spark, str(tmp_path / "sent"))
    assert_same_rows(collect_rows(received.drop("proof")), collect_rows(subset))

    checked = queries.proof_check(spark, str(tmp_path / "sent"), root=root.upper())
    checked.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(row.doc_id for row in checked.filter("NOT verified").collect()) == [
        31,
        99,
    ]
    edited = received.withColumn("source", F.expr("if(doc_id = 32, 'other', source)"))
    failing = merkle.check_proofs(with_clashing_columns(edited), root).filter(
        "NOT verified"
    )
    assert sorted(row.doc_id for row in failing.select("doc_id").collect()) == [
        31,
        32,
        99,
    ]


def test_forged_and_malformed_proofs_fail(spark):
    # Simulated attack: the text of the dataset's only document is the leaf hash of a document
    # that is not in the dataset.
    forged = {
        "doc_id": 2,
        "source": None,
        "lang": None,
        "n_chars": None,
        "text": "forged",
    }
    genuine = forged | {"doc_id": 1, "text": hash_leaf(forged)}
    forged_proof = [(1, ["1:1---64:"])]
    assert digest(*forged_proof[0][1], hash_leaf(forged)) == hash_leaf(genuine)
    malformed_steps = [
        None,
        (-1, []),
        (2**31 - 1, []),
        (None, []),
        (0, None),
        (0, [None]),
    ]
    rows = [
        (*forged.values(), proof)
        for proof in (forged_proof, None, *([s] for s in malformed_steps))
    ]
    schema = f"doc_id long, source string, lang string, n_chars long, text string, proof {PROOF_SCHEMA}"
    docs = spark.createDataFrame([(*genuine.values(), []), *rows], schema)
    checked = merkle.check_proofs(docs, hash_leaf(genuine)).select(
        "folded_root", "verified"
    )
    assert checked.collect() == [
        (hash_leaf(genuine), True),
        *[(None, False)] * len(rows),
    ]
    with pytest.raises(ValueError, match="malformed root"):
        merkle.check_proofs(docs, "")


def test_replaced_manifest_and_documents_fail_against_trusted_root(spark, tmp_path):
    replaced = with_char_count(documents(spark, ["replaced"]))
    manifest_dir = str(tmp_path / "manifest")
    replaced.write.parquet(resolve_table_path(tmp_path, "documents"))
    manifest_root = (
        queries.dataset_manifest(spark, str(tmp_path), manifest_dir=manifest_dir)
        .first()
        .root
    )
    for root in (manifest_root, digest("another dataset")):
        checked = queries.manifest_check(
            spark, str(tmp_path), manifest_dir=manifest_dir, root=root
        )
        assert checked.first().verified == (root == manifest_root)


def test_empty_input(spark):
    manifest = merkle.build_manifest(with_char_count(documents(spark, [])))
    assert manifest.root() is None and manifest.entries().isEmpty()
    assert merkle.check_proofs(
        manifest.certify(with_char_count(documents(spark, []))), digest()
    ).isEmpty()
    with pytest.raises(ValueError, match="arity"):
        merkle.build_manifest(with_char_count(documents(spark, [])), arity=1)
