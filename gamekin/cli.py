"""The command line: work on catalog tables, run a job on a folder, or start a stream."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from gamekin import learning, plans, streaming
from gamekin.plans import publishing
from gamekin.plans.labels import get_games_on_list
from gamekin.plans.model import Damping, SimilarityModel
from gamekin.plans.quality import sort_out_sources
from gamekin.plans.upkeep import backfill_lists
from gamekin.session import build_session
from gamekin.settings import PRODUCTION, STRICT
from gamekin.sources.catalogue import Catalogue, SourceError, check_sources, find_table
from gamekin.sources.tables import WriteError
from gamekin.sources.workspace import temporary_tables
from gamekin.streaming.live_model import LiveTermStatistics, NewGameNeighbours
from gamekin.streaming.tag_feed import EditSessions, TagActivity, TagIngest, TagState
from gamekin.streaming.tagging_delay import TaggingDelay

log = logging.getLogger(__name__)

# Source table options and their default table names.
SOURCES = {
    "tags": "game_tags",
    "games": "games",
    "groups": "customer_groups",
    "lists": "listed_games",
}
STREAMS = {
    "tag-ingest": TagIngest,
    "tag-state": TagState,
    "tag-activity": TagActivity,
    "edit-sessions": EditSessions,
    "tagging-delay": TaggingDelay,
    "term-statistics": LiveTermStatistics,
    "new-game-neighbours": NewGameNeighbours,
}


def discover_batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public `(spark, data_dir) -> DataFrame` functions, keyed by name."""
    jobs = {}
    for package in (plans, streaming, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                signature = inspect.signature(function)
                params_match = list(signature.parameters) == ["spark", "data_dir"]
                if (
                    params_match
                    and signature.return_annotation is DataFrame
                    and name[0] != "_"
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gamekin").setLevel(logging.INFO)
    if options.command is None:
        for name, job in discover_batch_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        with temporary_tables():
            options.command(SparkSession.getActiveSession() or build_session(), options)
    except (SourceError, WriteError) as error:
        log.error("Stopped: %s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gamekin", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: Callable | None,
        help_text: str,
        *sources: str,
        target: str | None = None,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        if target:
            subparser.add_argument("target", help=f"name of the {target}")
        for source in sources:
            subparser.add_argument(
                f"--{source}", default=SOURCES[source], help="default: %(default)s"
            )
        return subparser

    base_sources = "tags", "games"
    publish = add_command(
        "publish",
        _publish,
        "publish similar games",
        *base_sources,
        "groups",
        target="table",
    )
    publish.add_argument("--run-date", help="yyyy-mm-dd; today by default")
    publish.add_argument("--channels", nargs="+", default=PRODUCTION.channels)
    publish.add_argument("--keep-other-channels", action="store_true")
    publish.add_argument("--neighbours", type=int, default=PRODUCTION.neighbours)
    publish.add_argument(
        "--strict", action="store_true", help="apply the stricter rules"
    )
    publish.add_argument(
        "--resume", action="store_true", help="keep channels that have this date"
    )
    publish.add_argument("--log-table", help="table to which the run's log is appended")

    trial = add_command(
        "trial",
        _trial,
        "write a few games' lists",
        *base_sources,
        "lists",
        target="table",
    )
    trial.add_argument("--list-name", default="top")
    trial.add_argument(
        "--damped-labels", default="damped_labels", help="default: %(default)s"
    )
    for label_type in ("provider", "tag"):
        trial.add_argument(
            f"--{label_type}-documents", type=int, default=0, help="pseudo-documents"
        )

    backfill = add_command(
        "backfill",
        _backfill,
        "rebuild past dates' lists",
        *base_sources,
        target="table",
    )
    backfill.add_argument("run_dates", nargs="+", metavar="yyyy-mm-dd")
    backfill.add_argument(
        "--redo", action="store_true", help="also replace finished dates"
    )

    add_command(
        "add-groups", _add_groups, "serve new customer groups", "groups", target="table"
    )
    add_command("withdraw", _withdraw, "empty a published table", target="table")
    add_command(
        "validate",
        _validate,
        "set unusable source rows aside",
        *base_sources,
        target="database",
    )

    add_command("jobs", None, "list the jobs that `run` takes")
    run = add_command("run", _run, "run a job on a folder of Parquet tables")
    run.add_argument("job", choices=discover_batch_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="new Parquet folder for the result; else some rows are shown"
    )

    stream = add_command("stream", _stream, "run a streaming job", *base_sources)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "inbox", help="folder with a subfolder of arriving files per feed"
    )
    stream.add_argument("folder", help="folder for the job's output and state")
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    return parser


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    rules = STRICT if options.strict else PRODUCTION
    publishing.publish_similar_games(
        *(
            find_table(spark, name)
            for name in (options.tags, options.games, options.groups)
        ),
        options.target,
        options.run_date,
        rules=replace(
            rules, channels=tuple(options.channels), neighbours=options.neighbours
        ),
        keep_other_channels=options.keep_other_channels,
        resume=options.resume,
        log_table=options.log_table,
    ).show(truncate=False)


def _trial(spark: SparkSession, options: argparse.Namespace) -> None:
    table_names = (options.tags, options.games, options.lists)
    tags, games, lists = (find_table(spark, name) for name in table_names)
    query_games = None if lists is None else get_games_on_list(lists, options.list_name)
    damping = None
    pseudo_doc_counts = (options.provider_documents, options.tag_documents)
    if any(pseudo_doc_counts):
        labels = find_table(spark, options.damped_labels)
        check_sources({"damped_labels": labels})
        damping = Damping(labels, *pseudo_doc_counts)
    publishing.write_trial_list(
        tags, games, query_games, options.target, damping=damping
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    backfill_lists(
        _load_catalogue(spark, options),
        options.target,
        options.run_dates,
        redo=options.redo,
    )


def _add_groups(spark: SparkSession, options: argparse.Namespace) -> None:
    publishing.add_customer_groups(find_table(spark, options.groups), options.target)


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    publishing.withdraw_recommendations(spark, options.target)


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    sort_out_sources(*_load_catalogue(spark, options), options.target).show()


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    result = discover_batch_jobs()[options.job](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_class = STREAMS[options.job]
    static_inputs = []
    if job_class is LiveTermStatistics:
        static_inputs = [_load_catalogue(spark, options).games]
    elif job_class is NewGameNeighbours:
        static_inputs = [SimilarityModel(_load_catalogue(spark, options))]
    job = job_class(spark, options.inbox, options.folder, *static_inputs)
    if options.every:
        job.start(options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _load_catalogue(spark: SparkSession, options: argparse.Namespace) -> Catalogue:
    tags = find_table(spark, options.tags)
    games = find_table(spark, options.games)
    check_sources({"game_tags": tags, "games": games})
    return Catalogue(tags, games)
