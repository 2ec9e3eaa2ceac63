"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pedalpost.jobs import (
    bike_report,
    language_reports,
    station_register,
    station_report,
    tag_tables,
    trip_loads,
)
from pedalpost.plans import fleet, quality
from pedalpost.plans.languages import REPORT_TOP, REPORT_YEARS, language_ranking
from pedalpost.plans.tags import post_tags
from pedalpost.queries.catalog import all_queries
from pedalpost.session import build_session
from pedalpost.sinks.text import print_report_preview
from pedalpost.sources.blocks import read_lines_with_offsets
from pedalpost.sources.delimited import read_trips
from pedalpost.sources.languages import load_vocabulary, read_languages
from pedalpost.sources.lines import read_lines, stream_lines
from pedalpost.sources.tables import load_table
from pedalpost.streaming import bikes, demand, intake, posts, turnarounds
from pedalpost.streaming.runs import process_available_data, stream_table
from pedalpost.workspace import cleanup_scratch_folders

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, start a Spark session and run the selected job."""
    options = build_parser().parse_args(argv)
    with build_session(options.master, dict(options.conf)) as spark:
        try:
            options.run(spark, options)
        finally:
            cleanup_scratch_folders(spark)


def _run_bike_report(spark: SparkSession, options: Options) -> None:
    """Write the text report of the five fleet analyses, and print the head of each section."""
    report = bike_report.write_bike_report(
        spark, options.trips, options.stations, options.output, options.strict
    )
    print_report_preview(report, bike_report.LINE_FORMATS)
    print(f"the whole report is in {options.output}")


def _run_station_report(spark: SparkSession, options: Options) -> None:
    """Write the report of matched trips and mean ride times; print the counts and three means."""
    report = station_report.write_station_report(
        spark, options.trips, options.stations, options.output, options.strict
    )
    print_report_preview(report, station_report.LINE_FORMATS)
    print(f"the whole report is in {options.output}")


def _run_bike_route(spark: SparkSession, options: Options) -> None:
    """List the trips of one bike in time order."""
    trips = read_trips(spark, options.trips, options.strict)
    has_bike_id = options.bike is not None
    route = (
        fleet.route_of_bike(trips, options.bike)
        if has_bike_id
        else fleet.top_bike_route(trips)
    )
    _write_or_show(route.orderBy("leg"), options)


def _run_language_report(spark: SparkSession, options: Options) -> None:
    """Print each year's most tagged programming languages from a post dump."""
    vocabulary = read_languages(spark, options.languages, options.header_lines)
    report = language_reports.language_report(
        spark, options.posts, vocabulary, options.years, options.top, options.strict
    )
    language_reports.show_report(report, options.years, options.top)


def _run_language_preview(spark: SparkSession, options: Options) -> None:
    """Print the language ranking from the first posts in each block of a dump."""
    report = language_reports.language_report_preview(
        spark,
        options.posts,
        read_languages(spark, options.languages, options.header_lines),
        options.years,
        options.top,
        options.block_bytes,
        options.lines_per_block,
        options.strict,
    )
    language_reports.show_report(report, options.years, options.top)


def _run_answer_report(spark: SparkSession, options: Options) -> None:
    """List how many of each language's questions are answered each year, and how fast."""
    vocabulary = read_languages(spark, options.languages, options.header_lines)
    report = language_reports.answer_report(spark, options.posts, vocabulary)
    _write_or_show(report.orderBy("year", "language"), options)


def _run_language_migration(spark: SparkSession, options: Options) -> None:
    """List where each language's askers go from one year to the next."""
    vocabulary = read_languages(spark, options.languages, options.header_lines)
    report = language_reports.build_migration_report(spark, options.posts, vocabulary)
    _write_or_show(report.orderBy("year", "from_language", "to_language"), options)


def _export_tags(spark: SparkSession, options: Options) -> None:
    """Write a dump's tags with their years to a new Parquet folder."""
    tag_tables.export_post_tags(
        spark, options.posts, options.target, options.by_year, options.strict
    )


def _run_report_from_export(spark: SparkSession, options: Options) -> None:
    """Print the language ranking from exported tags."""
    vocabulary = read_languages(spark, options.languages, options.header_lines)
    occurrences = tag_tables.read_post_tags(spark, options.export)
    report = language_ranking(occurrences, vocabulary, options.years, options.top)
    language_reports.show_report(report, options.years, options.top)


def _preview_files(spark: SparkSession, options: Options) -> None:
    """List the first line and the line count of text files."""
    _write_or_show(
        quality.preview_files(read_lines_with_offsets(spark, options.files)), options
    )


def _audit_dump(spark: SparkSession, options: Options) -> None:
    """Check that dump files are complete, and count their usable lines."""
    _write_or_show(quality.audit_post_dump(read_lines(spark, options.posts)), options)


def _quarantine_trips(spark: SparkSession, options: Options) -> None:
    """Split trip files into a table of valid trips and a quarantine of rejected lines."""
    trip_loads.quarantine_trips(
        spark, options.files, options.target, options.quarantine
    )


def _load_trips(spark: SparkSession, options: Options) -> None:
    """Append the trip files of a folder that have not been loaded yet."""
    file_names = trip_loads.load_new_files(
        spark, options.inbox, options.target, options.max_files
    )
    print(f"loaded {len(file_names)} files")


def _upsert_trips(spark: SparkSession, options: Options) -> None:
    """Merge trip files and their corrections into a table."""
    table = trip_loads.open_trip_table(spark, options.table)
    if options.seed:
        table.seed(spark.read.parquet(options.seed))
    trip_loads.upsert_trips(table, options.files)


def _sync_stations(spark: SparkSession, options: Options) -> None:
    """Bring the station register up to a new edition, and list what changed."""
    register = station_register.open_register_table(spark, options.table)
    if options.seed:
        register.seed(spark.read.parquet(options.seed))
    _write_or_show(station_register.sync_register(register, options.files), options)


def _refresh_tags(spark: SparkSession, options: Options) -> None:
    """Update a table of tags by post from a newer dump."""
    table = tag_tables.open_tag_table(spark, options.table)
    if options.seed:
        table.seed(post_tags(spark.read.parquet(options.seed), "post_id"))
    tag_tables.refresh_post_tags(table, options.posts)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a named query over a data folder."""
    _write_or_show(all_queries()[options.name](spark, options.data_dir), options)


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a table current from the files that land in a folder."""
    writer = _build_stream_writer(spark, options)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        process_available_data(writer)


def _build_stream_writer(spark: SparkSession, options: Options) -> DataStreamWriter:
    inbox, path = options.inbox, options.table
    match options.job:
        case "post-tags":
            return posts.append_post_tags(stream_lines(spark, inbox), path)
        case "trip-intake":
            table = intake.ingested_trip_table(spark, path)
            return intake.maintain_trips(stream_lines(spark, inbox), table)
        case "language-report":
            return posts.maintain_language_report(
                stream_table(spark, inbox, "posts"),
                load_vocabulary(spark, options.data_dir),
                posts.report_table(spark, path),
            )
    trips = stream_table(spark, inbox, "trips")
    match options.job:
        case "departures":
            stations = load_table(spark, options.data_dir, "stations")
            return demand.maintain_departures(
                trips, stations, demand.departure_table(spark, path)
            )
        case "heavy-users":
            return demand.maintain_heavy_users(
                trips, demand.heavy_user_table(spark, path)
            )
        case "positions":
            return bikes.maintain_positions(trips, bikes.position_table(spark, path))
        case "sessions":
            return bikes.maintain_sessions(trips, bikes.session_table(spark, path))
        case "turnarounds":
            return turnarounds.append_turnarounds(trips, path)
    raise ValueError(f"unknown streaming job {options.job}")


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser; each subcommand stores its handler in ``options.run``."""
    parser = argparse.ArgumentParser(
        prog="pedalpost",
        description="Spark analytics for bike-share trips and tagged Q&A posts.",
    )
    parser.add_argument(
        "--master", help="cluster address, such as local[8] or spark://host:7077"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    _add_strict_arg(
        add_command("bike-report", _run_bike_report, "trips", "stations", "output")
    )
    _add_strict_arg(
        add_command(
            "station-report", _run_station_report, "trips", "stations", "output"
        )
    )
    route_cmd = add_command("bike-route", _run_bike_route, "trips")
    route_cmd.add_argument(
        "--bike", type=int, help="its id; by default the most ridden bike"
    )
    _add_strict_arg(route_cmd)
    _add_output_args(route_cmd)

    report_cmd = add_command(
        "language-report", _run_language_report, "posts", "languages"
    )
    _add_ranking_args(report_cmd, REPORT_YEARS, REPORT_TOP)
    _add_strict_arg(report_cmd)

    preview_cmd = add_command(
        "language-preview", _run_language_preview, "posts", "languages"
    )
    _add_ranking_args(
        preview_cmd, language_reports.PREVIEW_YEARS, language_reports.PREVIEW_TOP
    )
    preview_cmd.add_argument(
        "--block-bytes", type=int, default=language_reports.PREVIEW_BLOCK_BYTES
    )
    preview_cmd.add_argument(
        "--lines-per-block", type=int, default=language_reports.PREVIEW_LINES_PER_BLOCK
    )
    _add_strict_arg(preview_cmd)

    for name, handler in (
        ("answer-report", _run_answer_report),
        ("language-migration", _run_language_migration),
    ):
        language_cmd = add_command(name, handler, "posts", "languages")
        _add_header_lines_arg(language_cmd)
        _add_output_args(language_cmd)

    export_cmd = add_command("export-tags", _export_tags, "posts", "target")
    export_cmd.add_argument(
        "--by-year", action="store_true", help="write one folder per year"
    )
    _add_strict_arg(export_cmd)

    from_export_cmd = add_command(
        "report-from-export", _run_report_from_export, "export", "languages"
    )
    _add_ranking_args(from_export_cmd, REPORT_YEARS, REPORT_TOP)

    _add_output_args(add_command("peek", _preview_files, "files"))
    _add_output_args(add_command("audit-dump", _audit_dump, "posts"))

    add_command("quarantine-trips", _quarantine_trips, "files", "target", "quarantine")
    load_cmd = add_command("load-trips", _load_trips, "inbox", "target")
    load_cmd.add_argument("--max-files", type=int, help="stop after this many files")
    _add_seed_arg(add_command("upsert-trips", _upsert_trips, "files", "table"), "trips")
    _add_seed_arg(add_command("refresh-tags", _refresh_tags, "posts", "table"), "posts")
    sync_cmd = add_command("sync-stations", _sync_stations, "files", "table")
    _add_seed_arg(sync_cmd, "stations")
    _add_output_args(sync_cmd)

    _add_stream_subcommands(add_command("stream", _stream))
    _add_query_args(add_command("query", _run_query))
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_strict_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )


def _add_ranking_args(
    parser: argparse.ArgumentParser, years: tuple[int, int], top_n: int
) -> None:
    parser.add_argument(
        "--years", type=int, nargs=2, default=years, metavar=("FIRST", "LAST")
    )
    parser.add_argument("--top", type=int, default=top_n, help="languages per year")
    _add_header_lines_arg(parser)


def _add_header_lines_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--header-lines", type=int, default=1, help="of the language list"
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )


def _add_seed_arg(parser: argparse.ArgumentParser, dataset: str) -> None:
    parser.add_argument(
        "--seed", help=f"Parquet {dataset} to start from if the table is new"
    )


def _add_query_args(parser: argparse.ArgumentParser) -> None:
    queries = dict(sorted(all_queries().items()))
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:30}{query.__doc__}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    parser.add_argument("data_dir")
    _add_output_args(parser)


def _add_stream_subcommands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, help_text, *extra_path_args in (
        ("post-tags", "append the tags of XML dump files"),
        ("trip-intake", "keep the latest version of each trip of CSV files"),
        ("language-report", "rank the languages of Parquet posts", "data_dir"),
        ("departures", "count Parquet trips per town and hour", "data_dir"),
        ("heavy-users", "list the heavy users of Parquet trips"),
        ("positions", "keep each bike's last terminal from Parquet trips"),
        ("sessions", "group Parquet trips into spells of use"),
        ("turnarounds", "match returns with prompt departures in Parquet trips"),
    ):
        job_cmd = subparsers.add_parser(name, help=help_text)
        for path_arg in ("inbox", "table", *extra_path_args):
            job_cmd.add_argument(path_arg)
        job_cmd.add_argument(
            "--every", help="keep running at an interval such as '5 minutes'"
        )
