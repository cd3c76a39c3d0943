"""The command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from typing import get_origin

from pyspark.sql import DataFrame, SparkSession

from thriftwatt.domain import DEFAULT_CATEGORY, DEFAULT_REGION
from thriftwatt.errors import ConvergenceError, ExportError, SettingError, SourceError
from thriftwatt.jobs import loading, regional_study, reports
from thriftwatt.jobs.incremental import RegionalStore
from thriftwatt.jobs.release import publish_release
from thriftwatt.plans import get_query_catalogue
from thriftwatt.session import build_session
from thriftwatt.settings import DEFAULT_SETTINGS, Settings
from thriftwatt.sources.feeds import (
    REGIONAL_FIELDS,
    SEGMENT_FIELDS,
    build_weather_fields,
)
from thriftwatt.sources.tables import read_table, stream_table
from thriftwatt.storage.files import SharedPath
from thriftwatt.storage.stored_table import StoredTable
from thriftwatt.streaming.consumption import NationalTotalsStream, SoberWeeksStream
from thriftwatt.streaming.regional import RegionalWeatherStream
from thriftwatt.streaming.running import wait_for
from thriftwatt.streaming.weather import (
    CurrentReadingsStream,
    WeatherFilesStream,
    WeeklyWeatherStream,
)

log = logging.getLogger("thriftwatt")

_TABLE_STREAMS = {
    "sober-weeks": (SoberWeeksStream, "segment_weeks"),
    "national-totals": (NationalTotalsStream, "segment_weeks"),
    "weekly-weather": (WeeklyWeatherStream, "weather_obs"),
    "current-readings": (CurrentReadingsStream, "weather_obs"),
}
_OPTION_PARSERS = {
    int: int,
    float: float,
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_query_catalogue().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    if args.command == "describe":
        print(_describe_query(get_query_catalogue()[args.name]))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.WARNING if args.quiet else logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if args.write and SharedPath(spark, args.write).exists():
            raise SettingError(
                f"{args.write} exists already; --write needs a new folder"
            )
        settings = (
            Settings.from_file(spark, args.settings)
            if args.settings is not None
            else DEFAULT_SETTINGS
        )
        result = args.run(spark, settings.updated(dict(args.set)), args)
    except (SettingError, SourceError, ExportError, ConvergenceError) as error:
        log.error("%s", error)
        return 1
    if args.write:
        result.write.parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="thriftwatt", description="Electricity sobriety analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    pairs = {"type": _pair, "action": "append", "default": [], "metavar": "KEY=VALUE"}

    def command(run: Callable[..., DataFrame]) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        sub.add_argument("--settings", metavar="FILE", help="a .properties file")
        sub.add_argument("--set", help="a setting, which wins over the file", **pairs)
        sub.add_argument(
            "--write",
            metavar="FOLDER",
            help="write the whole result as Parquet to this new folder",
        )
        sub.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="N",
            help="else print this many rows (default 50)",
        )
        sub.add_argument(
            "--quiet", action="store_true", help="log only warnings and errors"
        )
        return sub

    commands.add_parser("list", help="List the queries of the catalogue.")
    describe = commands.add_parser(
        "describe", help="Explain a query's result and options."
    )
    query = command(_query)
    for by_name in (describe, query):
        by_name.add_argument(
            "name",
            choices=get_query_catalogue(),
            metavar="name",
            help="a query that `list` shows",
        )
    query.add_argument("data_dir", help="the folder of Parquet tables")
    query.add_argument(
        "--option", help="a parameter of the query; repeat it to give a list", **pairs
    )
    load = command(_load)
    load.add_argument(
        "feed",
        choices=("segments", "regional", "weather", "any"),
        help="`any` infers the columns",
    )
    load.add_argument("location", help="a file, folder or glob pattern")
    load.add_argument(
        "--view", help="the view to publish; by default that of the settings"
    )
    named = command(_reports)
    named.add_argument("location", help="the consumption files")
    named.add_argument(
        "keys",
        nargs="*",
        default=reports.DEFAULT_KEYS,
        help="by default those of the three segments",
    )
    command(_parity).add_argument("location", help="the consumption files")
    merge = command(_merge)
    merge.add_argument("inbox", help="the folder of regional files")
    merge.add_argument(
        "output", help="where the table, its ledger and its quarantine are kept"
    )
    stream = command(_stream)
    stream.add_argument(
        "job", choices=(*_TABLE_STREAMS, "regional-weather", "weather-files")
    )
    stream.add_argument("inbox", help="the watched folder")
    stream.add_argument("output", help="where the job's tables and checkpoint are kept")
    stream.add_argument(
        "--weather-inbox", help="for regional-weather, the watched folder of readings"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes'; else stop once caught up",
    )
    for listing in (_current, _unused):
        command(listing).add_argument("table", help="the location of a stored table")
    release = command(_release)
    release.add_argument("consumption", help="the consumption files")
    release.add_argument("weather", help="the weather files")
    release.add_argument("data_dir", help="the folder with the table of supply zones")
    release.add_argument(
        "output", help="where the releases and their manifests are kept"
    )
    ask = command(_ask)
    ask.add_argument("location", help="the consumption files")
    ask.add_argument("key", help="the key of the query's text in the settings")
    for regional in (command(_regional), stream):
        regional.add_argument("--region", default=DEFAULT_REGION)
        regional.add_argument("--category", default=DEFAULT_CATEGORY)
    return parser


def _describe_query(query: Callable[..., DataFrame]) -> str:
    options = [
        f"  {name}={option.default!r}"
        for name, option in _get_query_options(query).items()
        if name != "settings"
    ]
    about = [inspect.getdoc(query), inspect.getdoc(inspect.getmodule(query))]
    return "\n\n".join(
        [*about, "\n".join(["Options:", *options]) if options else "No options."]
    )


def _get_query_options(query: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    return {
        name: p
        for name, p in inspect.signature(query).parameters.items()
        if p.kind is p.KEYWORD_ONLY
    }


def _query(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Run a query of the catalogue on a folder of tables."""
    query = get_query_catalogue()[args.name]
    parameters = _get_query_options(query)
    options = (
        {"settings": settings}
        if parameters.pop("settings", None) and (args.settings or args.set)
        else {}
    )
    for name, text in args.option:
        if name not in parameters:
            raise SettingError(
                f"{args.name} has no option {name!r}; it has: {', '.join(parameters) or 'none'}"
            )
        kind = parameters[name].annotation
        if get_origin(kind) in (Collection, Sequence):
            options.setdefault(name, []).append(text)
            continue
        try:
            options[name] = _OPTION_PARSERS.get(kind, str)(text)
        except (KeyError, ValueError) as error:
            raise SettingError(
                f"the option {name} must be of type {kind.__name__}, not {text!r}"
            ) from error
    return query(spark, args.data_dir, **options)


def _load(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Load delimited files and publish them as a view."""
    view = args.view
    if view is None:
        view = settings.require(
            "meteo.view.raw" if args.feed == "weather" else "conso.view"
        )
    if args.feed == "any":
        return loading.load_all_columns(spark, args.location, view)
    fields = {
        "segments": SEGMENT_FIELDS,
        "regional": REGIONAL_FIELDS,
        "weather": build_weather_fields(settings),
    }
    return loading.load_files(spark, args.location, view, fields[args.feed])


def _reports(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Run stored queries, by key, on consumption files."""
    return reports.run_named_reports(spark, args.location, args.keys, settings)


def _ask(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Run one stored query, which may use any column of the consumption files, and give its whole result."""
    return reports.run_on_all_columns(spark, args.location, args.key, settings)


def _release(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Publish each region's weekly sobriety and temperature as CSV files with a manifest."""
    zones = read_table(spark, args.data_dir, "supply_zones")
    return publish_release(
        zones, args.consumption, args.weather, args.output, settings
    ).read()


def _parity(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Compare the stored sobriety queries with the programmed ones."""
    return reports.check_parity(spark, args.location, settings)


def _regional(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Run the regional study on the files at conso.url and meteo.url."""
    return regional_study.study_files(spark, settings, args.region, args.category)


def _merge(spark: SparkSession, _: Settings, args: argparse.Namespace) -> DataFrame:
    """Merge new regional files into the table of current figures."""
    store = RegionalStore(spark, args.output)
    log.info("Took up %d new files", store.merge_new_files(args.inbox))
    return store.figures.read()


def _stream(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Start or resume a streaming job."""
    if args.job == "weather-files":
        job = WeatherFilesStream(spark, args.output, settings)
        inputs = [args.inbox]
    elif args.job == "regional-weather":
        job = RegionalWeatherStream(spark, args.output, args.region, args.category)
        readings = stream_table(spark, args.weather_inbox, "weather_obs")
        inputs = [stream_table(spark, args.inbox, "regional_weeks"), readings]
    else:
        kind, table = _TABLE_STREAMS[args.job]
        job = kind(spark, args.output)
        inputs = [stream_table(spark, args.inbox, table)]
    wait_for(job.start(*inputs, every=args.every))
    return job.read()


def _unused(spark: SparkSession, _: Settings, args: argparse.Namespace) -> DataFrame:
    """List the folders that a stored table no longer needs. Nothing is deleted."""
    return _folders_to_df(spark, StoredTable(spark, args.table).unused_folders())


def _current(spark: SparkSession, _: Settings, args: argparse.Namespace) -> DataFrame:
    """List the Parquet folders that hold a stored table's current rows, for other tools to read."""
    return _folders_to_df(spark, StoredTable(spark, args.table).current_folders())


def _folders_to_df(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
