"""Command-line interface for the streaming queries, dashboards, filter rules and built-in jobs."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidings import schemas
from tidings.functions.phrasing import full_rules
from tidings.functions.polarity import basic_rules
from tidings.operators import rules
from tidings.operators.panels import Dashboard, hashtag_panels, sentiment_panels
from tidings.operators.scoring import LexiconScorer
from tidings.operators.word_lists import WordLists
from tidings.plans.catalog import JOBS, get_job_summary
from tidings.session import build_session
from tidings.sinks.database import DatabaseTable
from tidings.sinks.tables import Table, open_existing_table, open_target
from tidings.sinks.target import Target
from tidings.sources.streams import Source
from tidings.sources.word_files import read_word_file
from tidings.streaming.application import Application
from tidings.streaming.hashtags import start_bounded_counting, start_counting
from tidings.streaming.relay import start_relay
from tidings.streaming.runtime import StreamGroup
from tidings.streaming.sentiment import start_scoring
from tidings.streaming.topics import start_delivery

_MAX_DISPLAY_CHARS = 80


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark takes its master and config from ``spark-submit``, if used."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidings").setLevel(logging.INFO)
    options.command(options)


def _start(options: Namespace) -> None:
    """Run the relay, sentiment and hashtag streams on a feed of envelopes."""
    spark = build_session()
    application = Application(
        spark, options.folder, _scorer(spark, options), serial_ids=True
    )
    try:
        application.start(_build_source(options), options.once).await_termination()
    finally:
        application.clean_up()


def _relay(options: Namespace) -> None:
    """Forward envelopes as two-field lines and quarantine invalid ones."""
    spark = build_session()
    source = _build_source(options)
    start_relay(
        spark, source, options.target, options.progress, options.once
    ).awaitTermination()


def _sentiment(options: Namespace) -> None:
    """Score two-field lines and append them to a table."""
    spark = build_session()
    query = start_scoring(
        spark,
        _build_source(options),
        _build_target(spark, options, _message_schema(options), options.serial),
        options.progress,
        _scorer(spark, options),
        options.quarantine,
        options.once,
    )
    query.awaitTermination()


def _hashtags(options: Namespace) -> None:
    """Maintain a table of per-minute hashtag counts from two-field lines."""
    spark = build_session()
    source = _build_source(options)
    if options.lateness is None:
        table = _build_target(spark, options, schemas.HASHTAG_COUNTS)
        query = start_counting(spark, source, table, options.progress, options.once)
        try:
            StreamGroup([query]).await_termination()
        finally:
            table.clean_up()
    else:
        lateness = timedelta(minutes=options.lateness)
        start_bounded_counting(
            spark, source, options.target, options.progress, options.once, lateness
        ).awaitTermination()


def _deliver(options: Namespace) -> None:
    """Store the posts that match the current rules, with their tags."""
    spark = build_session()
    source = _build_source(options)
    rule_set = _open_rule_set(options)
    query = start_delivery(
        spark, source, options.target, options.progress, rule_set, options.once
    )
    query.awaitTermination()


def _dashboard(options: Namespace) -> None:
    """Print the dashboard panels for a stored table every ten seconds."""
    spark = build_session()
    if options.dashboard == "hashtags":
        schema = schemas.HASHTAG_COUNTS
        panels = hashtag_panels()
    else:
        schema = _message_schema(options)
        panels = sentiment_panels(options.serial or "line_id")
    if options.database:
        dashboard = Dashboard(
            _build_target(spark, options, schema, options.serial), panels
        )
    else:
        dashboard = Dashboard(
            open_existing_table(spark, options.target, schema), panels
        )
    for snapshot in [dashboard.refresh()] if options.once else dashboard.follow():
        for name, panel_df in snapshot.items():
            print(name)
            panel_df.show(options.rows, _MAX_DISPLAY_CHARS)


def _add_rule(options: Namespace) -> None:
    """Add a filter rule, replacing any existing rule with the same id."""
    topic = rules.Topic(options.tag, options.keywords, options.lang, options.exclude)
    rules.add_rules(_open_rule_set(options), {options.id: topic})


def _delete_rules(options: Namespace) -> None:
    """Delete filter rules by id."""
    rules.delete_rules(_open_rule_set(options), options.ids)


def _list_rules(options: Namespace) -> None:
    """Print the filter rules as JSON lines."""
    for rule in _open_rule_set(options).read().orderBy("rule_id").toLocalIterator():
        print(json.dumps(rule.asDict(), ensure_ascii=False))


def _run(options: Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    result_df = JOBS[options.job](build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, _MAX_DISPLAY_CHARS)


def _list_jobs(options: Namespace) -> None:
    """List the built-in jobs."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {get_job_summary(job)}")


def _build_source(options: Namespace) -> Source:
    return Source(options.source, options.format, dict(options.option))


def _build_target(
    spark: SparkSession,
    options: Namespace,
    schema: StructType,
    serial_col: str | None = None,
) -> Target:
    if options.database is None:
        return Table(spark, options.target, schema, serial=serial_col)
    settings = json.loads(options.database.read_text(encoding="utf-8"))
    return DatabaseTable(
        spark, settings.pop("url"), options.target, schema, settings, serial_col
    )


def _message_schema(options: Namespace) -> StructType:
    id_schema = schemas.struct(**{options.serial or "line_id": schemas.LONG})
    return StructType([*id_schema, *schemas.SCORED_TEXTS])


def _scorer(spark: SparkSession, options: Namespace) -> LexiconScorer:
    modifiers = None
    if options.modifiers:
        modifiers = read_word_file(spark, options.modifiers, schemas.WORD_MODIFIERS)
    if options.lexicon:
        word_lists = WordLists(
            read_word_file(spark, options.lexicon, schemas.LEXICON), modifiers
        )
    else:
        word_lists = WordLists.english(spark, modifiers)
    return LexiconScorer(word_lists, full_rules if options.full_rules else basic_rules)


def _open_rule_set(options: Namespace) -> Target:
    return open_target(build_session(), options.rules, schemas.RULES)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tidings", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[Namespace], None],
        *groups: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_group in groups:
            add_group(subparser)
        return subparser

    start = add_command("start", _start, _add_source_options, _add_scorer_options)
    start.add_argument(
        "--folder", required=True, help="holds all tables and saved progress"
    )

    stream_opts = (_add_source_options, _add_location_options)
    add_command("relay", _relay, *stream_opts)
    table_opts = (_add_database_option, _add_serial_option)
    sentiment = add_command(
        "sentiment", _sentiment, *stream_opts, *table_opts, _add_scorer_options
    )
    sentiment.add_argument(
        "--quarantine", required=True, help="folder for lines without text"
    )
    storage_group = add_command(
        "hashtags", _hashtags, *stream_opts
    ).add_mutually_exclusive_group()
    _add_database_option(storage_group)
    storage_group.add_argument(
        "--lateness",
        type=float,
        metavar="MINUTES",
        help="drop later lines, forget old minutes and write only changed counts",
    )
    add_command("deliver", _deliver, *stream_opts, _add_rules_option).set_defaults(
        format="parquet"
    )

    dashboard = add_command("dashboard", _dashboard, *table_opts, _add_rows_option)
    dashboard.add_argument("dashboard", choices=["sentiment", "hashtags"])
    dashboard.add_argument("--target", required=True, help="the target of the stream")
    dashboard.add_argument("--once", action="store_true", help="print once and end")

    add_rule = add_command("add-rule", _add_rule, _add_rules_option)
    add_rule.add_argument("id")
    add_rule.add_argument("--tag", required=True)
    add_rule.add_argument(
        "--keywords", required=True, nargs="+", help="any one must occur"
    )
    add_rule.add_argument("--lang", help="by default any language")
    add_rule.add_argument(
        "--exclude", nargs="+", default=[], choices=schemas.REACTION_TYPES
    )
    add_command("delete-rules", _delete_rules, _add_rules_option).add_argument(
        "ids", nargs="+"
    )
    add_command("list-rules", _list_rules, _add_rules_option)

    run = add_command("run", _run, _add_rows_option)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", help="new folder for the whole result, instead of printing"
    )
    add_command("jobs", _list_jobs)
    return parser


def _add_source_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", help="folder to watch; not needed for kafka or socket"
    )
    parser.add_argument(
        "--format", default="text", help="text, relay, parquet, kafka or socket"
    )
    parser.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option of Spark's stream reader",
    )
    parser.add_argument(
        "--once", action="store_true", help="work through the backlog and end"
    )


def _add_location_options(parser: ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="where the result is stored")
    parser.add_argument(
        "--progress", required=True, help="folder from which a restart carries on"
    )


def _add_scorer_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lexicon",
        help="Parquet or tab-separated tok, valence; replaces the built-in lists",
    )
    parser.add_argument("--modifiers", help="Parquet or tab-separated tok, kind, b")
    parser.add_argument(
        "--full-rules", action="store_true", help="also heed idioms and the like"
    )


def _add_database_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database",
        type=Path,
        metavar="FILE",
        help="JSON file of JDBC options such as url, user and password; --target is then a table",
    )


def _add_serial_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--serial",
        metavar="COLUMN",
        help="the table numbers its rows in this column and has no line_id",
    )


def _add_rules_option(parser: ArgumentParser) -> None:
    parser.add_argument("--rules", required=True, help="folder of the rule set")


def _add_rows_option(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
