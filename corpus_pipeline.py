"""From raw documents to token ids: filter, deduplicate, mix and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last pass every input column through unchanged, regardless of its name.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pacewright.llm import bpe, quality, queries, simhash, toxicity
from pacewright.sources.folders import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty, too short, repetitive or atypical for their language.

    Long texts are not truncated, thresholds are inclusive, and duplicate rows get the same result.
    Rows with a null language are compared against all languages pooled.
    """
    return quality.drop_low_quality(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled texts in ``sf_dir``.

    Null and empty texts are kept, and long texts are not truncated. Rows scoring exactly at the
    threshold are dropped, and duplicate rows get the same result.
    """
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Null and blank texts form one cluster, and long texts are not truncated. Ties on id are broken
    by text hash, and only one copy of an exact duplicate row is kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times so that sources match their target weights.

    Null is treated as its own source, texts with no words are dropped, and long texts are never
    split. Ties are broken by id and text, and duplicate rows are sampled together.
    """
    return queries.build_weighted_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row to ``token_ids`` and compute digests of the ids and the decoded text.

    Null or empty texts produce no ids, and long texts are not truncated. Among pairs of equal rank
    the leftmost merges first. Duplicate rows are preserved, and other columns are dropped.
    """
    encoded_df = bpe.encode(docs, queries.read_vocabulary(), round_trip=True)
    return queries.compute_token_digests(encoded_df, "source", "token_ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate Parquet in the shared directory."""
    docs = queries.read_corpus(spark, sf_dir)
    *intermediate_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    for stage_fn in intermediate_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of the tables documents and labels")
    parser.add_argument("output_dir", help="new folder for the encoded documents")
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    run(session, options.data_dir).write.parquet(options.output_dir)
