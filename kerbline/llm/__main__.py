"""Run a corpus job on a data directory. See ``python -m kerbline.llm --help``."""

import argparse
from collections.abc import Sequence

from kerbline.llm import jobs
from kerbline.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.archived_pages,
        jobs.document_languages,
        jobs.embedding_components,
        jobs.packed_pieces,
        jobs.quality_scores,
        jobs.secret_spans,
        jobs.shingle_components,
        jobs.token_digests,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet to a new directory."""
    parser = argparse.ArgumentParser(
        "kerbline.llm",
        epilog="\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(f"kerbline {args.job}"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
