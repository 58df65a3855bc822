"""Entry points for publishing recommendation tables."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct

from gamekin.plans.labels import CHANNEL_KEY
from gamekin.plans.model import Damping, SimilarityModel
from gamekin.plans.ranking import (
    CUSTOMER_GROUP,
    for_customer_groups,
    in_published_order,
    rank_all_listings,
    rank_main_listings,
)
from gamekin.plans.run_log import RUN_SCOPE, Outcome, RunLog
from gamekin.session import run_concurrently
from gamekin.settings import PRODUCTION, TRIAL, Rules
from gamekin.sources.catalogue import Catalogue, SourceError, check_sources
from gamekin.sources.tables import (
    DatedOrcTable,
    OrcTable,
    UnpartitionedOrcTable,
    WriteError,
)
from gamekin.sources.workspace import materialize, temporary_tables

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = {
    "game_tags": ["walletgameid", "tagname", "classification", "channel"],
    "games": ["walletgameid", "gameid", "providername", "classification", "channel"],
    "customer_groups": CUSTOMER_GROUP,
    "listed_games": ["walletgameid"],
}


def publish_similar_games(
    tags: DataFrame | None,
    games: DataFrame | None,
    customer_groups: DataFrame | None,
    target: str,
    run_date: str | None = None,
    *,
    rules: Rules = PRODUCTION,
    keep_other_channels: bool = False,
    resume: bool = False,
    log_table: str | None = None,
    guard: Callable[[DataFrame], DataFrame] = lambda df: df,
    after_channel: Callable[[Outcome], None] = lambda outcome: None,
) -> DataFrame:
    """Rank and publish similar games for every channel and customer group.

    A channel's existing rows are replaced only after the new rows are fully written, so the site
    never reads an empty table. Each channel is committed before the next is computed, so an
    interrupted run loses at most one channel's work and can safely be rerun.

    Args:
        target: Name of the ORC table. If missing, it is created with a partition per channel.
        run_date: Value of the `rundate` column, as 'yyyy-mm-dd'. Defaults to today.
        keep_other_channels: Retain existing rows for channels not in `rules.channels`.
        resume: Skip channels that are already published for this run date.
        log_table: Name of a table to which each outcome, including failures, is appended
            immediately.
        guard: Transform applied to the output before it is written. It may fail the write.
        after_channel: Callback invoked after each channel. It may raise to abort the run.

    Returns:
        The run log, with one `Outcome` per computed channel and one for the overall run.

    Raises:
        SourceError: A required table or column is missing. The target is unchanged.
        WriteError: A channel's write failed and its existing rows were retained. All other
            channels were still attempted.
    """
    run_date = (date.fromisoformat(run_date) if run_date else date.today()).isoformat()
    table = get_published_table(
        SparkSession.active() if tags is None else tags.sparkSession, target
    )
    run_log = RunLog(table, run_date, log_table)
    log.info("Publishing to %s for %s started", target, run_date)
    try:
        _validate_required_sources(
            game_tags=tags, games=games, customer_groups=customer_groups
        )
        published_channels = (
            _get_channels_published_for(table, run_date) if resume else []
        )
        write_errors = []
        for channel in rules.channels:
            if channel in published_channels:
                continue
            model = SimilarityModel(
                Catalogue(tags, games), replace(rules, channels=(channel,))
            )
            outcome, write_error = _publish_channel(
                model, customer_groups, run_log, guard
            )
            if write_error:
                write_errors.append(write_error)
            after_channel(outcome)
        if write_errors:
            raise write_errors[0]
        if not keep_other_channels:
            for channel in set(table.parts()) - set(rules.channels):
                table.drop_part(channel)
    except Exception as error:
        run_log.record(RUN_SCOPE, f"{type(error).__name__}: {error}")
        raise
    run_log.record(RUN_SCOPE)
    log.info("Publishing to %s for %s ended", target, run_date)
    return run_log.rows()


def republish_channel(
    catalogue: Catalogue,
    customer_groups: DataFrame,
    target: str,
    channel: str,
    run_date: str | None = None,
    rules: Rules = PRODUCTION,
) -> DataFrame:
    """Republish a single channel without recomputing or rewriting the others."""
    channel_rules = replace(rules, channels=(channel,))
    return publish_similar_games(
        *catalogue,
        customer_groups,
        target,
        run_date,
        rules=channel_rules,
        keep_other_channels=True,
    )


@temporary_tables()
def add_customer_groups(customer_groups: DataFrame | None, target: str) -> None:
    """Append a copy of the published ranking for each customer group missing from `target`."""
    _validate_required_sources(customer_groups=customer_groups)
    table = get_published_table(customer_groups.sparkSession, target)
    published = table.read()
    group_key = struct(*CUSTOMER_GROUP)
    # A customer group that was duplicated in the input has duplicate copies of every list.
    existing_groups = materialize(
        published.where(col("rn") == 1)
        .groupBy(*published.columns)
        .count()
        .groupBy(group_key.alias("group"))
        .agg(F.max("count").alias("copies"))
    )
    new_groups = customer_groups.join(
        existing_groups, group_key == col("group"), "left_anti"
    )
    template = existing_groups.orderBy("copies").first()
    if template is None or new_groups.isEmpty():
        log.info("Nothing to add to %s", target)
        return
    for column in CUSTOMER_GROUP:
        published = published.where(col(column).eqNullSafe(template.group[column]))
    ranking = published.drop(*CUSTOMER_GROUP)
    table.append(
        for_customer_groups(
            ranking.distinct() if template.copies > 1 else ranking, new_groups
        )
    )


def withdraw_recommendations(spark: SparkSession, target: str) -> None:
    """Truncate `target`, removing all recommendations at once while keeping it queryable."""
    get_published_table(spark, target).truncate()
    log.info("Emptied %s", target)


@temporary_tables()
def write_trial_list(
    tags: DataFrame | None,
    games: DataFrame | None,
    query_games: DataFrame | None,
    target: str,
    rules: Rules = TRIAL,
    damping: Damping | None = None,
) -> None:
    """Overwrite `target` with the neighbours of `query_games` to test rules before production.

    A trial covers a single channel and uses only rows whose channel matches it exactly.
    Pseudo-documents are added only if `damping` is provided.
    """
    _validate_required_sources(game_tags=tags, games=games, listed_games=query_games)
    (channel,) = rules.channels
    in_channel = col("channel") == channel
    model = SimilarityModel(
        Catalogue(tags.where(in_channel), games.where(in_channel)), rules, damping
    )
    lists = model.neighbours_of(query_games)
    OrcTable(tags.sparkSession, target).overwrite(lists.drop(*CHANNEL_KEY))


def get_published_table(spark: SparkSession, table_name: str) -> OrcTable:
    """Return the recommendation table, preserving existing layouts with fewer partition columns."""
    table = DatedOrcTable(spark, table_name, part_column="devicetype")
    table_classes = {(): UnpartitionedOrcTable, ("devicetype",): OrcTable}
    if table.exists() and (
        table_cls := table_classes.get(tuple(table.partition_columns()))
    ):
        return table_cls(spark, table_name, part_column="devicetype")
    return table


def read_published(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a published recommendation table."""
    return in_published_order(spark.table(table_name))


def _validate_required_sources(**tables: DataFrame | None) -> None:
    try:
        check_sources(tables, REQUIRED_COLUMNS)
    except SourceError as error:
        log.error("Nothing is published: %s", error)
        raise


def _get_channels_published_for(table: OrcTable, run_date: str) -> list[str]:
    """Return the channels whose published rows have the given `run_date`.

    Channels are overwritten in full, so checking one row per channel is sufficient.
    """

    def has_run_date(channel: str) -> bool:
        rows = table.read().where(col("devicetype") == channel).take(1)
        return any(row.rundate == run_date for row in rows)

    return list(filter(has_run_date, table.parts())) if table.exists() else []


@temporary_tables()
def _publish_channel(
    model: SimilarityModel,
    customer_groups: DataFrame,
    run_log: RunLog,
    guard: Callable[[DataFrame], DataFrame],
) -> tuple[Outcome, WriteError | None]:
    """Compute and write a single channel, returning the logged outcome and any write error."""
    rules = model.rules
    games = model.catalogue.games
    table = run_log.target
    run_date = run_log.date
    (channel,) = rules.channels
    log.info("Channel %s started", channel)
    lists = materialize(model.lists())
    if rules.one_listing:
        rank_listings = partial(rank_main_listings, lists, games, rules)
        customer_groups = customer_groups.select(*CUSTOMER_GROUP).distinct()
    else:
        rank_listings = partial(rank_all_listings, lists, games)
    ranking, counts, has_no_groups = run_concurrently(
        table.spark,
        rank_listings,
        partial(_compute_run_counts, model, lists),
        customer_groups.isEmpty,
    )
    output_df = for_customer_groups(
        ranking.withColumn("rundate", lit(run_date)), customer_groups
    )

    table.prepare_for(output_df)
    write_error = None
    error_message = None if counts["n_pairs"] else "The results are empty"
    if error_message:
        log.error("Channel %s is skipped: its results are empty", channel)
    try:
        if error_message or has_no_groups:
            table.drop_part(channel)
        else:
            table.replace_part(channel, run_date, guard(output_df))
    except WriteError as error:
        write_error, error_message = error, str(error)
    log.info("Channel %s ended with %d pairs", channel, counts["n_pairs"])
    return run_log.record(channel, error_message, **counts), write_error


def _compute_run_counts(model: SimilarityModel, lists: DataFrame) -> dict[str, int]:
    """Count the labelled games, candidates and neighbour pairs."""
    metrics = {
        "n_labelled": model.roster.select(lit(1)),
        "n_candidates": model.candidates.select(lit(1)),
        "n_pairs": lists.select(size("found.shared")),
    }
    metric_dfs = (
        df.toDF("n").withColumn("of", lit(name)) for name, df in metrics.items()
    )
    totals = reduce(DataFrame.union, metric_dfs).groupBy("of").sum().collect()
    return dict.fromkeys(metrics, 0) | dict(totals)
