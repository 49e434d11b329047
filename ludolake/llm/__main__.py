"""Run a corpus query over a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from ludolake.llm import queries
from ludolake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ludolake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            help_text = inspect.getdoc(query).splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(name, help=help_text)
            subparser.add_argument(
                "--tables", required=True, help="folder of <table>.parquet"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
