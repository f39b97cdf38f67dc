"""The command line: explore a CSV catalog, or run a job over a folder of tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions.dates import VALID_YEAR_RANGE
from shelfscope.operators.browse import PREVIEW_ROWS, browse
from shelfscope.operators.clustering import FIT_METHODS, cluster_games
from shelfscope.operators.features import validate_axes
from shelfscope.operators.kmeans import MIN_K
from shelfscope.operators.lookups import lookup_game
from shelfscope.operators.plots import (
    take_first_per_cluster,
    get_default_axes,
    build_report_table,
    build_scatter_table,
)
from shelfscope.operators.saved_plots import get_games_at_point
from shelfscope.plans import (
    browsing,
    estimates,
    fitting,
    ingest,
    plotting,
    segments,
    trends,
    upkeep,
)
from shelfscope.plans.analysis import analyze_catalog, plot_trend
from shelfscope.schema import FEATURES, WILDCARD
from shelfscope.session import get_spark_session
from shelfscope.sources.csv_files import read_games
from shelfscope.sources.results import ResultStore
from shelfscope.streaming import catalog, clusters, drift, screens

_JOB_MODULES = (
    *(ingest, browsing, upkeep, trends, fitting, segments, plotting, estimates),
    *(catalog, screens, clusters, drift),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print or save its result."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfscope").setLevel(logging.INFO)
    try:
        result_df = arguments.handler(get_spark_session(), arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        raise SystemExit(f"shelfscope: {exc}") from exc
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.show, truncate=False)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs by name: public functions that take ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
        and inspect.signature(function, eval_str=True).return_annotation is DataFrame
    }


def _load_catalog(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return read_games(spark, arguments.csv_path, arguments.delimiter)


def _browse(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    games_df = _load_catalog(spark, arguments)
    return browse(
        games_df, arguments.columns, arguments.rows, arguments.width, arguments.vertical
    )


def _lookup(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return lookup_game(
        _load_catalog(spark, arguments), arguments.app_key, arguments.columns
    )


def _cluster(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    features = arguments.features
    x, y = arguments.axes or get_default_axes(features)
    validate_axes(features, x, y)
    _, clustered_df = cluster_games(
        _load_catalog(spark, arguments), features, arguments.k, arguments.method
    )
    return build_report_table(
        build_scatter_table(take_first_per_cluster(clustered_df), features, x, y)
    )


def _trend(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    year_range = VALID_YEAR_RANGE if arguments.plausible_years else None
    return plot_trend(spark, arguments.csv_path, year_range, arguments.delimiter)


def _analyze(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    paths = (arguments.csv_path, arguments.output_dir)
    fit_args = (arguments.features, arguments.k)
    return analyze_catalog(
        spark, *paths, *fit_args, arguments.axes, arguments.delimiter
    )


def _hover(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    index_df = ResultStore(spark, arguments.results_dir).read("point_index")
    return get_games_at_point(index_df, arguments.x, arguments.y)


def _import(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    games_df = ingest.import_csv(
        spark, arguments.csv_path, arguments.output_dir, arguments.delimiter
    )
    errors_df = (
        ResultStore(spark, arguments.output_dir).read("set_aside").select("fault")
    )
    return (
        games_df.selectExpr("'loaded' AS outcome")
        .union(errors_df)
        .groupBy("outcome")
        .count()
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[arguments.job]
    job_kwargs = dict(arguments.set)
    if arguments.output_dir:
        job_kwargs["output_dir"] = arguments.output_dir
    _, _, *accepted_params = inspect.signature(job).parameters
    if unknown_params := [name for name in job_kwargs if name not in accepted_params]:
        raise ValueError(
            f"{arguments.job} does not take {unknown_params}; it takes {accepted_params}"
        )
    return job(spark, arguments.data_dir, **job_kwargs)


def _job_parameter(assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    output_opts, source_opts, column_opts, fit_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    output_opts.add_argument(
        "--show", type=int, default=500, metavar="N", help="print up to N rows"
    )
    output_opts.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet instead"
    )
    source_opts.add_argument("csv_path", help="a CSV file or a folder of them")
    source_opts.add_argument("--delimiter", default=",")
    column_opts.add_argument(
        "--columns", nargs="+", default=[WILDCARD], metavar="COLUMN"
    )
    fit_opts.add_argument(
        "--features", nargs="+", default=list(FEATURES), metavar="COLUMN"
    )
    fit_opts.add_argument("-k", type=int, default=MIN_K, help="the number of clusters")
    fit_opts.add_argument(
        "--axes", nargs=2, metavar=("X", "Y"), help="the features to plot"
    )

    parser = argparse.ArgumentParser(prog="shelfscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=help_text, parents=[*parents, output_opts]
        )
        command.set_defaults(handler=handler)
        return command

    command = add_command(
        "browse", _browse, "show the first games", source_opts, column_opts
    )
    command.add_argument("--rows", type=int, default=PREVIEW_ROWS)
    command.add_argument(
        "--width", type=int, default=True, help="cut cells; 0 for no limit"
    )
    command.add_argument("--vertical", action="store_true", help="one line per value")

    command = add_command("lookup", _lookup, "show one game", source_opts, column_opts)
    command.add_argument("app_key")

    command = add_command(
        "cluster",
        _cluster,
        "cluster and list 20 games per cluster",
        source_opts,
        fit_opts,
    )
    command.add_argument("--method", choices=FIT_METHODS, default="mllib")

    command = add_command(
        "trend", _trend, "give the releases per year and their fitted line", source_opts
    )
    command.add_argument(
        "--plausible-years", action="store_true", help="leave out stray years"
    )

    command = add_command(
        "analyze",
        _analyze,
        "cluster, fit the trend and save it all",
        source_opts,
        fit_opts,
    )
    command.add_argument("output_dir")

    command = add_command(
        "hover", _hover, "list the games at a point of a saved plot, without a new fit"
    )
    command.add_argument("results_dir")
    command.add_argument("x", type=float, help="as plotted, so a price is in dollars")
    command.add_argument("y", type=float)

    command = add_command(
        "import",
        _import,
        "save the sound records, and set the others aside",
        source_opts,
    )
    command.add_argument("output_dir")

    command = add_command("run", _run, "run a job over a folder of Parquet tables")
    command.add_argument("job", choices=discover_jobs(), metavar="job")
    command.add_argument("data_dir")
    command.add_argument(
        "--output-dir", help="where the job keeps its tables and progress"
    )
    command.add_argument(
        "--set",
        type=_job_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as k=4",
    )

    subparsers.add_parser("jobs", help="list the jobs")
    return parser
