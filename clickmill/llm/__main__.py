"""``python -m clickmill.llm NAME --input TABLES --save FOLDER`` runs one corpus query."""

import argparse
import inspect
from collections.abc import Sequence

from clickmill.cli import get_public_functions, setting
from clickmill.llm import queries
from clickmill.session import build_session
from clickmill.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its result as Parquet."""
    queries_by_name = get_public_functions(queries)
    parser = argparse.ArgumentParser(
        prog="clickmill.llm",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query_fn)}"
            for name, query_fn in queries_by_name.items()
        ),
    )
    parser.add_argument(
        "name", choices=list(queries_by_name), metavar="name", help="one of those below"
    )
    parser.add_argument("--input", required=True, help="folder or URI of the tables")
    parser.add_argument(
        "--save", required=True, help="new folder for the returned rows"
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as name=value",
    )
    args = parser.parse_args(argv)
    spark = build_session(settings=dict(args.conf))
    with scratch_scope(spark):
        queries_by_name[args.name](spark, args.input).write.parquet(args.save)


if __name__ == "__main__":
    main()
