"""Command line: run a ready-made corpus query over a data folder."""

import argparse

from tocsin.llm import queries
from tocsin.session import build_session

_QUERIES = (
    queries.url_verdicts,
    queries.page_main_texts,
    queries.document_languages,
    queries.document_toxicity,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.packed_pieces,
    queries.stored_token_ids,
)


def main() -> None:
    """Run the query named on the command line."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(prog="tocsin.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--result",
        help="new folder for the result; without it the first rows are shown",
    )
    args = parser.parse_args()
    result = queries_by_name[args.name](build_session(), args.data)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
