"""CLI entry point: `python -m furrow.llm JOB DATA_DIR [options]`."""

from furrow.cli import main
from furrow.llm import jobs

JOBS = [
    jobs.archive_derivatives,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.stated_licences,
    jobs.near_duplicate_classes,
    jobs.repeated_passages,
    jobs.benchmark_overlap,
    jobs.packed_sequences,
    jobs.balanced_shards,
]

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
