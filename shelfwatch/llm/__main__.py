"""Apply a corpus operator to a directory of tables, and show or write the result."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from shelfwatch.llm import queries
from shelfwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m shelfwatch.llm", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = commands.add_parser(
                name, help=inspect.getdoc(query).replace("%", "%%")
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--input", required=True, help="folder of the corpus tables"
            )
            subparser.add_argument(
                "--output", help="folder to store the result in, under its name"
            )
    args = parser.parse_args(argv)

    writes_files = args.output and args.query is queries.token_files
    query_kwargs = {"output": f"{args.output}/tokens"} if writes_files else {}
    result = args.query(build_session(), args.input, **query_kwargs)
    if args.output:
        result.write.parquet(f"{args.output}/{args.name}")
    else:
        result.show()


if __name__ == "__main__":
    main()
