"""`python -m tripwake.llm QUERY --data FOLDER`: run a corpus query and show or save the result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tripwake.llm import queries
from tripwake.session import build_session
from tripwake.storage.scratch import scratch_scope

_QUERIES = (
    queries.page_texts,
    queries.quality_scores,
    queries.pseudo_likelihoods,
    queries.near_duplicate_classes,
    queries.embedding_components,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.token_counts,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("tripwake.llm", description="Corpus preparation on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the tables"
        )
        subparser.add_argument("--save", help="new folder for the result as Parquet")
        if query is queries.token_counts:
            subparser.add_argument(
                "--cache", dest="cache_dir", help="folder of the stored counts"
            )
            subparser.add_argument(
                "--tokenizer", dest="tokenizer_path", help=".json or .model file"
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("save")
    spark = build_session()
    with scratch_scope(spark):
        result_df = query(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
