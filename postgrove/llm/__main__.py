"""Run one training-data operator, and write its result as a Parquet table.

The input is a folder of tables named TABLE.parquet, or for formatted_chats JSON-lines files.
"""

from __future__ import annotations

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postgrove.cli import SESSION_SETTINGS
from postgrove.llm import queries
from postgrove.llm.chat_layouts import with_canonical_turns
from postgrove.llm.chat_template import format_chats
from postgrove.sources.folders import require_path_absent


def formatted_chats(spark: SparkSession, files: str) -> DataFrame:
    """Format JSON-lines chat records of mixed layouts; unmatched lines get null results."""
    return format_chats(with_canonical_turns(spark.read.text(files).toDF("record")))


COMMANDS = [
    queries.toxicity_scores,
    queries.page_texts,
    queries.benchmark_leaks,
    queries.document_token_counts,
    queries.embedding_components,
    queries.near_duplicate_classes,
    queries.document_languages,
    queries.mixing_rates,
    queries.url_verdicts,
    formatted_chats,
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit status."""
    parser = ArgumentParser(prog="postgrove.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for query in COMMANDS:
        summary = query.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            query.__name__, help=summary, description=query.__doc__
        )
        subparser.add_argument("input", help="folder to read")
        subparser.add_argument("output", help="new folder to write")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"postgrove {args.command}").config(
        map=SESSION_SETTINGS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        require_path_absent(spark, args.output)
        args.query(spark, args.input).write.parquet(args.output)
    except (FileExistsError, ValueError) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
