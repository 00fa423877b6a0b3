"""Entry points for a scheduler: run the full refresh, or one query by name."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from loadledger.operators.validation import ValidationError
from loadledger.plans.refresh import full_refresh
from loadledger.queries.catalog import get_all_queries
from loadledger.session import build_session
from loadledger.sources.lookups import DEFAULT_TARIFF


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in get_all_queries().items():
        print(f"{name:<32}{inspect.getdoc(query)}")


def _get_report_options(options: argparse.Namespace) -> dict:
    """Return the report options set on the command line, keyed by parameter name."""
    values = {
        name: getattr(options, name, None)
        for name in ("watts", "min_hours", "statement")
    }
    return {name: value for name, value in values.items() if value is not None}


def _run_query(options: argparse.Namespace) -> None:
    query = get_all_queries()[options.name]
    query_kwargs = _get_report_options(options)
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise ValidationError(
            f"{options.name} has no setting for {', '.join(sorted(unsupported))}"
        )
    result_df = query(build_session(options.name), options.data, **query_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _run_refresh(options: argparse.Namespace) -> None:
    spark = build_session("full_refresh")
    tariff = spark.read.parquet(options.tariff) if options.tariff else DEFAULT_TARIFF
    outputs_df = full_refresh(
        spark,
        options.feed,
        options.output,
        tariff,
        spark.read.parquet(options.devices),
        strict=options.strict,
        **_get_report_options(options),
    )
    outputs_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )

    query = subparsers.add_parser("query", help="run one query")
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output", help="new folder for the result; otherwise its top is shown"
    )
    query.add_argument(
        "--sql", dest="statement", help="Spark SQL, for the queries that answer it"
    )
    query.set_defaults(run=_run_query)

    refresh = subparsers.add_parser(
        "refresh", help="rebuild all tables and reports from a CSV feed"
    )
    refresh.add_argument("--feed", required=True, help="CSV file, or folder of them")
    refresh.add_argument("--devices", required=True, help="the register, as Parquet")
    refresh.add_argument(
        "--tariff", help="the tariff, as Parquet; otherwise the default one"
    )
    refresh.add_argument(
        "--output", required=True, help="folder of the tables and reports"
    )
    refresh.add_argument(
        "--strict", action="store_true", help="fail on any incomplete reading"
    )
    refresh.set_defaults(run=_run_refresh)

    for subparser in (query, refresh):
        subparser.add_argument(
            "--watts", type=float, help="high consumption lies above this power"
        )
        subparser.add_argument(
            "--min-hours", type=int, help="the shortest run that is reported"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loadledger").setLevel(logging.INFO)
    try:
        options.run(options)
    except ValidationError as error:
        raise SystemExit(f"loadledger: {error}") from error
