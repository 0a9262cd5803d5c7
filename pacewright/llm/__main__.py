"""Run a corpus job: ``python -m pacewright.llm JOB DATA_DIR [options]``."""

from pacewright.cli import main
from pacewright.llm import queries

JOBS = (
    queries.url_filter,
    queries.main_texts,
    queries.quality_rules,
    queries.quality_scores,
    queries.quality_reasons,
    queries.toxicity_scores,
    queries.license_scan,
    queries.lm_scores,
    queries.simhash_dedup,
    queries.embedding_duplicates,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.dataset_manifest,
    queries.manifest_check,
    queries.manifest_changes,
    queries.certified_documents,
    queries.proof_check,
    queries.conversation_faults,
    queries.repaired_conversations,
)
TABLES = ("documents", "pages", "labels", "embeddings", "conversations")

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS}, inputs=TABLES)
