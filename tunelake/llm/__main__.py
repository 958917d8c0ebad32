"""Run a corpus operator with its production settings on a folder of tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tunelake.llm import queries
from tunelake.session import get_session

QUERIES = dict(
    inspect.getmembers(
        queries, lambda member: getattr(member, "__module__", None) == queries.__name__
    )
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tunelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder of documents, labels and embeddings"
        )
        subparser.add_argument("output", help="a new folder for the result as Parquet")
    args = parser.parse_args(argv)
    QUERIES[args.query](
        get_session(f"tunelake {args.query}"), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
