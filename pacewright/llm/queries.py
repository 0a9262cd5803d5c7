"""Jobs that run the corpus operators on a directory of tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding, label) and
``conversations`` (conv_id, turn, role, text), each stored as ``NAME.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.llm import (
    bpe,
    embedding_dedup,
    lm_scoring,
    merkle,
    mixing,
    quality,
    quality_classifier,
    simhash,
    toxicity,
)
from pacewright.llm.conversations import ConversationRepair
from pacewright.llm.edit_search import EditCosts
from pacewright.llm.extraction import extract_main_text
from pacewright.llm.licenses import scan_licenses
from pacewright.llm.rule_ensemble import RuleEnsemble
from pacewright.llm.url_filter import apply_url_rules
from pacewright.operators.frames import create_local_df
from pacewright.sources.folders import Folder
from pacewright.sources.tables import DataDir, resolve_table_path

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_corpus(
    spark: SparkSession, data_dir: DataDir, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(resolve_table_path(data_dir, table_name))


def url_filter(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Allow or block each page using the longest host and path rule that matches its URL."""
    rules_df = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_corpus(spark, data_dir, "pages"), rules_df)


def simhash_dedup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are connected by Hamming distances of at most 2."""
    return simhash.find_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=3, radius=2
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: DataDir, *, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return compute_token_digests(
        bpe.encode(docs, read_vocabulary(tokenizer_dir), round_trip=True)
    )


def license_scan(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Label each document with the licenses it mentions or whose notices it contains."""
    return scan_licenses(read_corpus(spark, data_dir)).drop("matches")


def lm_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = lm_scoring.train(docs.filter(~held_out))
    return lm_scoring.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each document for toxicity and list the toxic spans as ``start-end`` offsets."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    offsets_expr = (
        "array_join(transform(spans, span -> concat(span.start, '-', span.end)), ',')"
    )
    return toxicity.score(docs, fit_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        "predicted",
        F.expr(offsets_expr).alias("offsets"),
    )


def main_texts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extract the main article text from each page."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Plan a corpus-sized data mix, with source weights cycling through 1, 2 and 3."""
    return build_weighted_mix(read_corpus(spark, data_dir)).plan()


def quality_rules(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each document's quality metrics and check them against its language's histograms."""
    return quality.assess_quality(read_corpus(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster each label's embeddings that are connected by cosine similarities of at least 0.93."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return embedding_dedup.near_duplicates(embeddings, threshold=0.93)


def quality_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each document for quality using rules trained on two thirds of the labels."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    model = quality_classifier.fit(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = quality_classifier.score(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_reasons(
    spark: SparkSession, data_dir: DataDir, *, model_file: str = ""
) -> DataFrame:
    """Return each document's quality score and the rules that explain it.

    The model is loaded from ``model_file`` if it exists, so an unlabelled corpus can be scored like
    an earlier one. Otherwise it is trained on the labels and saved to ``model_file``, if given.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    file = model_file and Folder(spark, model_file)
    if file and file.exists():
        return quality_classifier.explain(docs, RuleEnsemble.read(file))
    model = quality_classifier.fit(docs, read_corpus(spark, data_dir, "labels"))
    if file:
        model.write(file)
    return quality_classifier.explain(docs, model)


def dataset_manifest(
    spark: SparkSession, data_dir: DataDir, *, manifest_dir: str = ""
) -> DataFrame:
    """Return each document's Merkle proof, and save the manifest if a new directory is given."""
    manifest = merkle.build_manifest(read_corpus(spark, data_dir))
    if manifest_dir:
        manifest.write(manifest_dir)
    return manifest.entries()


def manifest_check(
    spark: SparkSession, data_dir: DataDir, *, manifest_dir: str = "", root: str = ""
) -> DataFrame:
    """Verify the documents against a previously saved manifest.

    Pass a ``root`` obtained out of band to also detect a manifest replaced along with the documents.
    """
    trusted_root = root and merkle.parse_root(root)
    manifest = _read_manifest(spark, manifest_dir)
    report_df = build_verification_report(manifest, read_corpus(spark, data_dir))
    if trusted_root:
        return report_df.withColumn(
            "verified", F.col("folded_root").eqNullSafe(trusted_root)
        )
    return report_df


def certified_documents(
    spark: SparkSession, data_dir: DataDir, *, manifest_dir: str = ""
) -> DataFrame:
    """Attach proofs from a dataset's saved manifest to the documents, which may be a subset of it."""
    return _read_manifest(spark, manifest_dir).certify(read_corpus(spark, data_dir))


def proof_check(spark: SparkSession, data_dir: DataDir, *, root: str = "") -> DataFrame:
    """Verify documents with attached proofs against a dataset's Merkle root, without its manifest."""
    checked_df = merkle.check_proofs(read_corpus(spark, data_dir), root)
    return checked_df.select("doc_id", "folded_root", "verified")


def manifest_changes(
    spark: SparkSession, data_dir: DataDir, *, manifest_dir: str = ""
) -> DataFrame:
    """List the ids with rows added or removed, including duplicates, since a manifest was saved."""
    previous_manifest = _read_manifest(spark, manifest_dir)
    return merkle.build_manifest(read_corpus(spark, data_dir)).changes_since(
        previous_manifest
    )


def repaired_conversations(
    spark: SparkSession, data_dir: DataDir, *, prices: str = ""
) -> DataFrame:
    """Repair each conversation into alternating user and assistant turns at minimum edit cost.

    ``prices`` overrides any of the default costs, ``delete=4,insert=3,rerole=3,truncated=3``.
    """
    return _build_conversation_repair(spark, data_dir, prices).turns()


def conversation_faults(
    spark: SparkSession, data_dir: DataDir, *, prices: str = ""
) -> DataFrame:
    """Report each conversation's faults and the edits that ``repaired_conversations`` applies."""
    return _build_conversation_repair(spark, data_dir, prices).report()


def build_verification_report(manifest: merkle.Manifest, docs: DataFrame) -> DataFrame:
    """Report whether each document matches the manifest, along with a digest of its proof."""
    siblings = F.array_join(F.flatten("proof.siblings"), "")
    return manifest.verify(docs).select(
        manifest.id_column,
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def fit_toxicity_model(
    spark: SparkSession, data_dir: DataDir
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents, holding out a quarter of them."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(~_in_fold(2, of=4))
    return toxicity.fit(read_corpus(spark, data_dir), train_labels)


def read_vocabulary(tokenizer_dir: str = "") -> bpe.Vocabulary:
    """Read the production vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return bpe.Vocabulary.read(os.path.join(vocab_dir, VOCABULARY_FILE))


def compute_token_digests(encoded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids (as text) and decoded bytes."""
    ids_text = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2(ids_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_columns,
    )


def build_weighted_mix(docs: DataFrame) -> mixing.DataMix:
    return mixing.DataMix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        scale=1.0,
        max_copies=3,
    )


def _read_manifest(spark: SparkSession, manifest_dir: str) -> merkle.Manifest:
    if not manifest_dir:
        raise ValueError("name the folder of a stored manifest")
    return merkle.Manifest.read(spark, manifest_dir)


def _build_conversation_repair(
    spark: SparkSession, data_dir: DataDir, prices: str
) -> ConversationRepair:
    overrides = [entry.partition("=") for entry in prices.split(",") if entry]
    if not all(
        name in EditCosts._fields and cost.isdecimal() for name, _, cost in overrides
    ):
        raise ValueError(
            f"malformed prices {prices!r}: expected a list like insert=9,delete=2"
        )
    edit_costs = EditCosts(**{name: int(cost) for name, _, cost in overrides})
    return ConversationRepair(
        read_corpus(spark, data_dir, "conversations"), prices=edit_costs
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of the id, which any tool can reproduce. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
