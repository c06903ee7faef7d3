"""Run a corpus job from the command line."""

from lendspark.llm import queries
from lendspark.llm.cli import main

JOBS = [
    queries.source_mix,
    queries.token_files,
    queries.token_counts,
    queries.languages,
    queries.near_duplicates,
    queries.document_shards,
    queries.page_archives,
    queries.benchmark_leaks,
    queries.quality_votes,
    queries.toxicity_scores,
    queries.repaired_conversations,
    queries.vector_codes,
    queries.repeated_lines,
]

if __name__ == "__main__":
    main(JOBS)
