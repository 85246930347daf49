"""Command-line interface for running the study, named queries, batch scoring and streaming jobs."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import PENALTY_GRID, HOLDOUT_FRACTION, SEED
from halfstar.models.additive import BASES, GENRE_FORMS, AdditiveModel
from halfstar.models.bias import BiasModel
from halfstar.models.intervals import IntervalModel
from halfstar.plans.current import CurrentRatings
from halfstar.plans.erasure import IncompleteErasureError, RatingStore
from halfstar.plans.fold_in import FoldInModel
from halfstar.plans.onboard import onboard_splits
from halfstar.plans.refresh import IncrementalModel
from halfstar.plans.study import StudyPipeline
from halfstar.plans.training import write_predictions
from halfstar.queries.index import all_queries
from halfstar.session import build_session
from halfstar.sources.export import FORMAT_OPTIONS, export_table
from halfstar.sources.tables import SCHEMAS, read_parquet
from halfstar.sources.versions import VersionedOutput
from halfstar.streaming.ingest import RatingIngest
from halfstar.streaming.items import LiveItemEffects, TrendingItems
from halfstar.streaming.job import KeyedTableJob, read_file_stream
from halfstar.streaming.model import LiveModel
from halfstar.streaming.serving import (
    DailyErrors,
    RequestOutcomes,
    RequestScoring,
    union_requests_and_ratings,
)
from halfstar.streaming.sittings import UserSessions

Command = Callable[[SparkSession, Namespace], None]

# Help text for each path argument.
PATH_ARG_HELP = {
    "users": "Parquet table with a user_id column",
    "data_dir": "folder of <table>.parquet inputs",
    "ratings": "text file, folder or glob of user::item::rating::time lines",
    "movies": "text file, folder or glob of item::title::genres lines",
    "model": "folder in which a model was published",
    "catalog": "Parquet table of movies",
    "requests": "Parquet score requests",
    "feed": "Parquet rating events",
    "train": "Parquet ratings to fit on",
    "test": "Parquet ratings to tune on",
    "validation": "Parquet ratings for the final score",
    "folder": "folder for the job's own tables and progress",
}


def run_study(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the full study pipeline, from raw text files to the leaderboard."""
    settings = (
        args.seed,
        args.holdout_share,
        tuple(args.grid),
        args.basis,
        args.genre_form,
    )
    StudyPipeline(spark, args.ratings, args.movies, args.folder, *settings).run().show()


def onboard(spark: SparkSession, args: Namespace) -> None:
    """Import external train, test and validation splits, quarantining invalid rows."""
    with VersionedOutput(spark, args.folder).publish() as version:
        splits_df = onboard_splits(
            version, args.train, args.test, args.validation, dict(args.columns)
        )
    splits_df.groupBy("split", "status").count().orderBy("split", "status").show()
    print(version.path)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show or export its result."""
    query = all_queries()[args.name]
    if args.store and "out_dir" not in signature(query).parameters:
        raise SystemExit(
            f"{args.name} stores no tables of its own; use --out to export its result"
        )
    result = (
        query(spark, args.data_dir, args.store)
        if args.store
        else query(spark, args.data_dir)
    )
    if args.out:
        export_table(result, args.out, args.format)
    else:
        result.show(truncate=60)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Score a batch of requests with a published four-effect model."""
    model = AdditiveModel.load(VersionedOutput(spark, args.model).latest())
    requests = _read(spark, args, "requests")
    catalog = _read(spark, args, "catalog")
    with VersionedOutput(spark, args.folder).publish() as version:
        write_predictions(version, model, requests, catalog)
    print(version.path)


def intervals(spark: SparkSession, args: Namespace) -> None:
    """Compute prediction intervals for a batch of requests with a published interval model."""
    model = IntervalModel.load(VersionedOutput(spark, args.model).latest())
    with VersionedOutput(spark, args.folder).publish() as version:
        version.write("intervals", model.predict(_read(spark, args, "requests")))
    print(version.path)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the users listed in a Parquet table from a rating store and its model."""
    store = RatingStore(spark, args.folder)
    users = read_parquet(spark, args.users, "user_id BIGINT", dict(args.columns))
    try:
        store.erase(users, _read(spark, args, "catalog"))
    except IncompleteErasureError as error:
        raise SystemExit(str(error)) from error
    store.summary().filter("kind = 'table'").select("member", "n", "n_erased").show()


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of events into the current ratings table."""
    table = CurrentRatings(spark, args.folder)
    if args.history:
        table.add_history(_read(spark, args, "history"))
    table.merge(_read(spark, args, "feed"))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the item and user model in <folder>/model with a batch of events."""
    model = IncrementalModel(spark, args.folder)
    if args.history:
        model.start(_read(spark, args, "history"))
    model.apply(_read(spark, args, "feed")).overall().show()


def fold_in(spark: SparkSession, args: Namespace) -> None:
    """Fold the users from a batch of events into a stored factor model, keeping item factors fixed."""
    model = FoldInModel(spark, args.folder)
    if args.history:
        model.start(_read(spark, args, "history"))
    model.fold_in(_read(spark, args, "feed"))


def watch_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw rating files as they arrive."""
    lines = read_file_stream(spark, args.ratings, "rating_lines", "text")
    RatingIngest(spark, args.folder).start(lines, args.interval).awaitTermination()


def watch_effects(spark: SparkSession, args: Namespace) -> None:
    """Update item effects from the rating stream."""
    _run_streaming_job(
        LiveItemEffects(spark, args.folder), _read_rating_stream(spark, args), args
    )


def watch_model(spark: SparkSession, args: Namespace) -> None:
    """Update the global mean and the item and user effects from the rating stream."""
    job = LiveModel(spark, args.folder)
    if args.history:
        job.add_history(_read(spark, args, "history"))
    _run_streaming_job(job, _read_rating_stream(spark, args), args)


def watch_trends(spark: SparkSession, args: Namespace) -> None:
    """Update weekly trending items from the rating stream."""
    _run_streaming_job(
        TrendingItems(spark, args.folder), _read_rating_stream(spark, args), args
    )


def watch_sittings(spark: SparkSession, args: Namespace) -> None:
    """Sessionize the rating stream by user."""
    _run_streaming_job(
        UserSessions(spark, args.folder), _read_rating_stream(spark, args), args
    )


def watch_errors(spark: SparkSession, args: Namespace) -> None:
    """Monitor a published model's daily error on the rating stream."""
    job = DailyErrors(
        spark, args.folder, BiasModel.load(VersionedOutput(spark, args.model).latest())
    )
    _run_streaming_job(job, _read_rating_stream(spark, args), args)


def watch_requests(spark: SparkSession, args: Namespace) -> None:
    """Score incoming requests with a published model."""
    job = RequestScoring(
        spark, args.folder, BiasModel.load(VersionedOutput(spark, args.model).latest())
    )
    _run_streaming_job(
        job, read_file_stream(spark, args.requests, "score_requests"), args
    )


def watch_outcomes(spark: SparkSession, args: Namespace) -> None:
    """Match score requests with subsequent ratings."""
    events = union_requests_and_ratings(
        read_file_stream(spark, args.requests, "score_requests"),
        _read_rating_stream(spark, args),
    )
    _run_streaming_job(RequestOutcomes(spark, args.folder), events, args)


def _read(spark: SparkSession, args: Namespace, arg_name: str) -> DataFrame:
    table = {
        "requests": "score_requests",
        "catalog": "movies",
        "history": "ratings",
        "feed": "rating_feed",
    }[arg_name]
    return read_parquet(
        spark, getattr(args, arg_name), SCHEMAS[table], dict(args.columns)
    )


def _parse_column_mapping(text: str) -> tuple[str, str]:
    canonical_name, source_name = text.split("=", 1)
    return canonical_name, source_name


def _read_rating_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_file_stream(spark, args.feed, "rating_feed")


def _run_streaming_job(job: KeyedTableJob, stream: DataFrame, args: Namespace) -> None:
    job.start(stream, args.interval).awaitTermination()
    job.result().show()


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="halfstar", description="Star-rating analytics on Spark."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def add_command(name: str, handler: Command, *path_args: str) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for path_arg in path_args:
            command_parser.add_argument(path_arg, help=PATH_ARG_HELP[path_arg])
        return command_parser

    study = add_command("study", run_study, "ratings", "movies", "folder")
    study.add_argument("--seed", type=int, default=SEED, help="seed of both draws")
    study.add_argument(
        "--holdout-share",
        type=float,
        default=HOLDOUT_FRACTION,
        help="share that each draw holds out",
    )
    study.add_argument(
        "--grid", type=float, nargs="+", default=PENALTY_GRID, help="penalties to try"
    )
    study.add_argument(
        "--basis",
        choices=BASES,
        default="raw",
        help="residuals that genres and years are fitted on",
    )
    study.add_argument(
        "--genre-form",
        choices=GENRE_FORMS,
        default="plain",
        help="how genre effects are regularized",
    )

    query = add_command("query", run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help=PATH_ARG_HELP["data_dir"])
    query.add_argument(
        "--store", help="folder for the tables that the query stores along the way"
    )
    query.add_argument("--out", help="new folder to export the result to")
    query.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="format of the export",
    )

    watch_model_parser = add_command("watch-model", watch_model, "feed", "folder")
    history_parsers = [
        add_command("upsert", upsert, "feed", "folder"),
        add_command("refresh", refresh, "feed", "folder"),
        add_command("fold-in", fold_in, "feed", "folder"),
        watch_model_parser,
    ]
    for subparser in history_parsers:
        subparser.add_argument("--history", help="Parquet ratings to start from")

    column_mapping_parsers = [
        add_command("onboard", onboard, "train", "test", "validation", "folder"),
        add_command("predict", predict, "model", "requests", "catalog", "folder"),
        add_command("intervals", intervals, "model", "requests", "folder"),
        add_command("erase", erase, "users", "catalog", "folder"),
        *history_parsers,
    ]
    for subparser in column_mapping_parsers:
        subparser.add_argument(
            "--columns",
            type=_parse_column_mapping,
            nargs="+",
            default=[],
            help="own names, as in user_id=userId",
        )

    streaming_parsers = [
        add_command("watch-files", watch_files, "ratings", "folder"),
        add_command("watch-effects", watch_effects, "feed", "folder"),
        add_command("watch-trends", watch_trends, "feed", "folder"),
        add_command("watch-sittings", watch_sittings, "feed", "folder"),
        add_command("watch-errors", watch_errors, "model", "feed", "folder"),
        add_command("watch-requests", watch_requests, "model", "requests", "folder"),
        add_command("watch-outcomes", watch_outcomes, "requests", "feed", "folder"),
        watch_model_parser,
    ]
    for subparser in streaming_parsers:
        subparser.add_argument(
            "--interval",
            help="keep running, as in '5 minutes'; by default stop when caught up",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        width = max(map(len, all_queries()))
        for name, query in all_queries().items():
            print(f"{name:<{width}}  {query.__doc__}")
    else:
        args.run(SparkSession.getActiveSession() or build_session(args.cores), args)
