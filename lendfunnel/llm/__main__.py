"""Run one corpus operator over a folder of Parquet tables, and save its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from lendfunnel.catalog import discover_queries
from lendfunnel.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``python -m lendfunnel.llm`` command-line interface."""
    parser = argparse.ArgumentParser(
        prog="python -m lendfunnel.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries("llm").items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--source", required=True, help="the folder of source tables"
        )
        subparser.add_argument(
            "--save", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.source).write.parquet(args.save)


if __name__ == "__main__":
    main()
