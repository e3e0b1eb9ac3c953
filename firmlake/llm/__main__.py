"""Command-line interface for the corpus jobs: ``python -m firmlake.llm <job> --snapshot DIR ...``."""

from firmlake.catalog import discover_jobs
from firmlake.cli import OPTIONS, Option, build_parser, main
from firmlake.llm import jobs

PARSER = build_parser(
    discover_jobs(jobs),
    {
        "out_dir": OPTIONS["out_dir"],
        "count": Option("--count", int, "neighbours per query"),
        "query_every": Option(
            "--query-every",
            int,
            "the vectors whose id is a multiple of this are the queries",
        ),
        "shards": Option("--shards", int, "number of shards"),
    },
    prog="python -m firmlake.llm",
    description="Prepare a corpus for training language models.",
)

if __name__ == "__main__":
    main(parser=PARSER)
