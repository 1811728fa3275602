"""Run one corpus query: ``python -m revtide.llm QUERY --source FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from revtide.llm import queries
from revtide.session import open_session

QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.near_duplicate_components,
    queries.redacted_documents,
    queries.token_counts,
    queries.encoded_documents,
    queries.packed_pieces,
    queries.nearest_embeddings,
)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revtide.llm", description=queries.__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        command.add_argument("--source", required=True, help="where the tables lie")
        command.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        command.set_defaults(query=query)
    options = parser.parse_args(arguments)
    options.query(open_session(), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
