"""Run a predefined corpus query: `python -m tickloom.llm --help`."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tickloom.llm import queries
from tickloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tickloom.llm", description=queries.__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("data_dir", help="the folder of the tables")
            subparser.add_argument("output", help="a new Parquet folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.name, args.local), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
