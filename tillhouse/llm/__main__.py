"""Apply a corpus operator to a folder of Parquet tables, and write its whole result to a new folder."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, unless spark-submit or the Spark defaults name one",
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "tables",
                help="folder with documents.parquet and the other corpus tables",
            )
            subparser.add_argument(
                "out", help="folder for the result, which must not exist yet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
