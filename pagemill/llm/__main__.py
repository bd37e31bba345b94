"""Run a training data job: ``python -m pagemill.llm JOB DATA_DIR [options]``."""

from pagemill.cli import main
from pagemill.llm import jobs

JOBS = (
    jobs.url_report,
    jobs.convert_archives,
    jobs.secret_report,
    jobs.language_report,
    jobs.pseudonymized_documents,
    jobs.token_report,
    jobs.contamination_report,
    jobs.near_duplicate_groups,
    jobs.similar_documents,
    jobs.toxicity_report,
    jobs.license_report,
    jobs.repetition_report,
    jobs.collapsed_documents,
    jobs.whitened_embeddings,
)

if __name__ == "__main__":
    main(jobs=JOBS)
