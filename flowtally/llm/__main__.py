"""Apply one corpus operator to the tables in a data directory and save the result as Parquet."""

import argparse
from collections.abc import Sequence

from flowtally.llm import queries
from flowtally.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.benchmark_contamination,
        queries.document_languages,
        queries.document_quality,
        queries.near_duplicate_classes,
        queries.page_texts,
        queries.personal_data_spans,
        queries.repeated_passages,
        queries.source_mixture,
        queries.token_counts,
        queries.url_verdicts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m flowtally.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args(argv)
    result_df = QUERIES[arguments.query](
        build_session(arguments.query), arguments.data_dir
    )
    result_df.write.parquet(arguments.output)


if __name__ == "__main__":
    main()
