"""CLI entry point for the corpus reports: `python -m earshot.llm`."""

import sys

from earshot.cli import main
from earshot.llm import queries

REPORT_JOBS = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.texts_without_repeats,
    queries.benchmark_contamination,
    queries.document_token_counts,
    queries.packing_plan,
    queries.archived_pages,
    queries.repeating_passages,
    queries.whitened_embeddings,
    queries.byte_pair_round_trip,
)

if __name__ == "__main__":
    sys.exit(main(jobs=REPORT_JOBS))
