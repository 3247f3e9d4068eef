"""Apply one training-data operator to the tables in a folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from cohortlake.llm import queries
from cohortlake.session import start_session

_ENTRY_POINTS = {
    function.__name__: function
    for function in (
        queries.page_texts,
        queries.chat_segments,
        queries.document_fingerprints,
        queries.benchmark_leaks,
        queries.document_licenses,
        queries.toxicity_scores,
        queries.packed_pieces,
        queries.training_sequences,
        queries.near_duplicate_groups,
        queries.document_languages,
        queries.backoff_scores,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the entry point specified on the command line."""
    parser = argparse.ArgumentParser(prog="cohortlake.llm", description=__doc__)
    parser.add_argument("name", choices=_ENTRY_POINTS)
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    _ENTRY_POINTS[args.name](start_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
