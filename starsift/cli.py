"""Run a job on app-store reviews. Inputs may be Parquet, CSV with a header or JSON Lines, on any storage Spark reads."""

import argparse
import datetime
import inspect
import json
import os
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift import queries, schemas
from starsift.jobs import (
    clean,
    collect,
    end_to_end,
    finalize,
    incremental,
    insights,
    publish,
    score,
    train,
    warehouse,
)
from starsift.jobs.result import JobResult
from starsift.operators import (
    bank_checks,
    classifier,
    ingest,
    topics,
    training,
    transformer,
    warehouse_reports,
)
from starsift.session import build_session
from starsift.sources.jdbc import Database
from starsift.sources.stages import read_feeds, read_stage, require_input, write_table
from starsift.sources.stored import is_stored_table
from starsift.sources.tables import empty_table
from starsift.sources.warehouse import Warehouse
from starsift.streaming import monitoring, stages
from starsift.streaming.arrivals import FileStreamSource
from starsift.streaming.warehouse import load_reviews

Command = Callable[[SparkSession, Namespace], JobResult | DataFrame | None]

_RESOURCE_SCHEMAS = {
    "registry": schemas.BANK_APPS,
    "translations": schemas.TRANSLATIONS,
    "lexicon": schemas.SENTIMENT_LEXICON,
    "theme_rules": schemas.THEME_RULES,
    "word_forms": schemas.WORD_FORMS,
}


def _query_descriptions() -> dict[str, str]:
    """Map query names to their docstring summaries, for queries that require only a data directory."""

    def has_extra_required_params(query: Callable) -> bool:
        params = list(inspect.signature(query).parameters.values())[2:]
        return any(
            param.default is param.empty and param.kind is not param.VAR_KEYWORD
            for param in params
        )

    return {
        name: query.__doc__.splitlines()[0]
        for name, query in queries.get_queries_by_name().items()
        if not has_extra_required_params(query)
    }


_OPTIONS = {
    "--feeds": dict(required=True, nargs="+", help="landed store responses"),
    "--input": dict(required=True, help="the stage to read"),
    "--output": dict(required=True, help="the job's output folder"),
    "--warehouse": dict(required=True, help="the warehouse's folder"),
    "--registry": dict(required=True, help="the table of banks and their apps"),
    "--translations": dict(required=True, help="the table of saved translations"),
    "--lexicon": dict(required=True, help="the sentiment lexicon"),
    "--theme-rules": dict(
        required=True, help="the table of each bank's themes and keywords"
    ),
    "--word-forms": dict(required=True, help="the dictionary with its stop lists"),
    "--classifier": dict(
        required=True,
        help="weights:TABLE, trained:TABLE (from the train command), transformer:FOLDER or python:MODULE:LOADER",
    ),
    "--batch-size": dict(
        type=int,
        default=classifier.BATCH_SIZE,
        help="texts per call of a Python classifier",
    ),
    "--phrase-rules": dict(
        action="store_true", help="apply idioms and the special cases of negation"
    ),
    "--lang": dict(
        default=ingest.DEFAULT_LANG, help="the language of the requests to take"
    ),
    "--country": dict(
        default=ingest.DEFAULT_COUNTRY, help="the country of the requests to take"
    ),
    "--count": dict(
        type=int,
        help=f"newest reviews per bank, 0 for all; by default {ingest.REVIEWS_PER_BANK}, but all in run-all",
    ),
    "--stage": dict(
        required=True, choices=list(publish.STAGES), help="which stage the input is"
    ),
    "--null-text": dict(
        action="append",
        default=[],
        help="a CSV field that counts as missing, such as N/A",
    ),
    "--first-id": dict(type=int, default=1, help="the first review id to give"),
    "--rebuild": dict(action="store_true", help="drop both tables first"),
    "--ethiopic": dict(
        action="store_true",
        help="learn from Ethiopic-script reviews instead of the others",
    ),
    "--service": dict(
        required=True,
        help="MODULE:FUNCTION that connects and returns a function from text to English",
    ),
    "--connections": dict(type=int, default=8, help="parallel connections"),
    "--url": dict(required=True, help="the database's JDBC address"),
    "--user": dict(help="the database user"),
    "--password-variable": dict(
        help="the environment variable that holds the user's password"
    ),
    "--bank": dict(help="only this bank"),
    "--label": dict(
        default="negative", help="only this stored label; an empty one matches all"
    ),
    "--theme": dict(help="only this theme"),
    "--days": dict(
        type=int, default=warehouse_reports.RECENT_DAYS, help="the length of the period"
    ),
    "--until": dict(
        type=datetime.date.fromisoformat,
        help="the period's last day; by default the latest stored",
    ),
    "--format": dict(
        default="parquet",
        choices=["parquet", "csv", "json"],
        help="the format of the arriving files",
    ),
    "--interval": dict(
        help="keep watching at this interval, such as '5 minutes'; by default stop when caught up"
    ),
    "--data": dict(required=True, help="a folder with one <table>.parquet per table"),
    "--save": dict(help="store the whole result here as Parquet"),
    "statement": dict(help="a Spark SQL query over banks and reviews"),
    "name": dict(
        choices=_query_descriptions(), metavar="name", help="one of the queries below"
    ),
}
_STREAM_OPTIONS = "--input --format --interval --output --save"
_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options.split()
        return handler

    return register


def _read_resource(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    path = getattr(args, name)
    if name == "translations" and is_stored_table(spark, path):
        return clean.translations_table(spark, path).read()
    return read_stage(spark, path, _RESOURCE_SCHEMAS[name])


def _load_classifier(spark: SparkSession, args: Namespace) -> classifier.Classifier:
    kind, _, location = args.classifier.partition(":")
    if kind == "weights":
        return classifier.linear_classifier(
            read_stage(spark, location, schemas.MODEL_WEIGHTS)
        )
    if kind == "trained":
        return training.trained_classifier(
            read_stage(spark, location, schemas.MODEL_WEIGHTS)
        )
    if kind == "transformer":
        return transformer.transformer_classifier(spark, location, args.batch_size)
    if kind == "python":
        return classifier.batch_classifier(
            pkgutil.resolve_name(location), args.batch_size
        )
    raise ValueError(f"--classifier must be {_OPTIONS['--classifier']['help']}")


def _validate_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return registry rows that satisfy the warehouse constraints and quarantine the rest in the output directory."""
    result = warehouse.check_banks(
        _read_resource(spark, args, "registry"),
        empty_table(spark, schemas.BANKS),
        args.output,
    )
    if quarantined_count := result.counts["quarantined_banks"]:
        print(
            f"starsift: {quarantined_count} registry rows were set aside in {args.output}",
            file=sys.stderr,
        )
    return result.rows


def _read_warehouse_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    review_warehouse = Warehouse(spark, args.warehouse)
    review_warehouse.require_tables()
    return review_warehouse.banks.read(), review_warehouse.reviews.read()


def _stream_source(args: Namespace) -> FileStreamSource:
    return FileStreamSource(args.input, args.format, interval=args.interval)


@_register_command("collect", "--feeds --output --registry --lang --country --count")
def _collect(spark, args):
    """Ingest landed app-store responses into the raw stage."""
    registry = _read_resource(spark, args, "registry")
    count = ingest.REVIEWS_PER_BANK if args.count is None else args.count
    return collect.collect(
        spark, args.feeds, args.output, registry, args.lang, args.country, count or None
    )


@_register_command("merge-edits", "--feeds --output --registry")
def _merge_edits(spark, args):
    """Upsert fetched reviews into the table of current review versions."""
    versions = collect.versions_table(spark, args.output)
    collect.merge_fetch(
        read_feeds(spark, args.feeds), _read_resource(spark, args, "registry"), versions
    )
    return versions.read()


@_register_command(
    "translate", "--input --translations --output --service --connections"
)
def _translate(spark, args):
    """Fetch missing translations for the raw stage and add them to the cache in the output directory."""
    raw_df = read_stage(spark, args.input, schemas.RAW)
    cache_table = clean.translations_table(spark, args.output)
    if not cache_table.exists():
        cache_table.overwrite(_read_resource(spark, args, "translations"))
    return clean.refresh_translations(
        raw_df, cache_table, pkgutil.resolve_name(args.service), args.connections
    )


@_register_command("clean", "--input --output --translations --null-text")
def _clean(spark, args):
    """Translate, deduplicate and clean the raw stage."""
    return clean.clean(
        spark,
        args.input,
        args.output,
        _read_resource(spark, args, "translations"),
        args.null_text,
    )


@_register_command(
    "score", "--input --output --lexicon --classifier --batch-size --phrase-rules"
)
def _score(spark, args):
    """Score the clean stage with the lexicon and a classifier."""
    lexicon = _read_resource(spark, args, "lexicon")
    return score.score(
        spark,
        args.input,
        args.output,
        lexicon,
        _load_classifier(spark, args),
        args.phrase_rules,
    )


@_register_command("train", "--input --output --ethiopic")
def _train(spark, args):
    """Train a classifier on the raw stage, using star ratings as labels."""
    return train.train_sentiment(
        read_stage(spark, args.input, schemas.RAW), args.output, args.ethiopic
    )


@_register_command("draft-rules", "--input --word-forms --save")
def _draft_rules(spark, args):
    """Draft theme rules from topics discovered in the clean stage."""
    reviews = read_stage(spark, args.input, schemas.CLEAN)
    return topics.draft_theme_rules(
        topics.discover_topics(reviews, _read_resource(spark, args, "word_forms"))
    )


@_register_command("finalize", "--input --output --theme-rules --word-forms --first-id")
def _finalize(spark, args):
    """Assign themes and review ids to the scored stage, and write keyword reports."""
    rules = _read_resource(spark, args, "theme_rules")
    word_forms = _read_resource(spark, args, "word_forms")
    return finalize.finalize(
        spark, args.input, args.output, rules, word_forms, args.first_id
    )


@_register_command("insights", "--input --output --registry")
def _insights(spark, args):
    """Generate per-bank insight reports from the final stage."""
    return insights.report_insights(
        spark, args.input, args.output, _read_resource(spark, args, "registry")
    )


@_register_command("load", "--input --warehouse --output --registry --rebuild")
def _load(spark, args):
    """Load the final stage into the warehouse."""
    require_input(spark, args.input)
    registry = _validate_registry(spark, args)
    return warehouse.load(
        Warehouse(spark, args.warehouse),
        args.input,
        args.output,
        registry,
        args.rebuild,
    )


@_register_command("verify", "--warehouse --output")
def _verify(spark, args):
    """Write the warehouse's seven integrity reports."""
    return warehouse.verify(*_read_warehouse_tables(spark, args), args.output)


@_register_command(
    "run-all",
    "--feeds --output --registry --translations --lexicon --classifier --batch-size --theme-rules --word-forms"
    " --count --lang --country --first-id",
)
def _run_all(spark, args):
    """Run every stage in order; rerun with the same output directory to resume."""
    tables = {name: _read_resource(spark, args, name) for name in _RESOURCE_SCHEMAS}
    for feed in args.feeds:
        require_input(spark, feed)
    tables["registry"] = _validate_registry(spark, args)
    resources = end_to_end.Resources(classifier=_load_classifier(spark, args), **tables)
    run_options = args.count or None, args.lang, args.country, args.first_id
    return end_to_end.run_all(spark, args.feeds, args.output, resources, *run_options)


@_register_command(
    "add-delivery",
    "--input --output --warehouse --registry --translations --lexicon --classifier --batch-size --theme-rules",
)
def _load_increment(spark, args):
    """Incrementally load a raw batch into the warehouse, skipping reviews seen in earlier batches."""
    raw_df = read_stage(spark, args.input, schemas.RAW)
    review_warehouse = Warehouse(spark, args.warehouse)
    tables = {
        name: _read_resource(spark, args, name)
        for name in ("translations", "lexicon", "theme_rules")
    }
    model = _load_classifier(spark, args)
    return incremental.add_delivery(
        raw_df,
        args.output,
        review_warehouse,
        _validate_registry(spark, args),
        classifier=model,
        **tables,
    )


@_register_command("publish", "--input --output --stage")
def _publish(spark, args):
    """Export a stage as CSV in its documented layout."""
    publish.publish(spark, args.input, args.output, args.stage)


@_register_command("check-banks", "--warehouse --registry --output --save")
def _check_banks(spark, args):
    """Validate the registry and the stored banks against the constraints and against each other."""
    registry, (banks, reviews) = _read_resource(
        spark, args, "registry"
    ), _read_warehouse_tables(spark, args)
    counts = warehouse.check_banks(registry, banks, args.output).counts
    return JobResult(bank_checks.find_bank_issues(registry, banks, reviews), counts)


@_register_command("backfill", "--warehouse --classifier --batch-size")
def _backfill(spark, args):
    """Backfill sentiment for stored reviews that have no valid prediction."""
    return warehouse.backfill_sentiment(
        Warehouse(spark, args.warehouse), _load_classifier(spark, args)
    )


@_register_command("retheme", "--warehouse --theme-rules")
def _reassign_themes(spark, args):
    """Reassign themes to stored reviews using the current rules."""
    return warehouse.retheme(
        Warehouse(spark, args.warehouse), _read_resource(spark, args, "theme_rules")
    )


@_register_command("remove-banks", "--warehouse --registry")
def _remove_banks(spark, args):
    """Delete banks that are no longer in the registry, along with their reviews."""
    return warehouse.remove_unregistered_banks(
        Warehouse(spark, args.warehouse), _read_resource(spark, args, "registry")
    )


@_register_command("compact", "--warehouse")
def _compact(spark, args):
    """Compact the reviews table into one sorted set of files, and list the directories no longer in use."""
    review_warehouse = Warehouse(spark, args.warehouse)
    review_warehouse.require_tables()
    review_warehouse.reviews.compact()
    print("\n".join(review_warehouse.reviews.unused_folders()))


@_register_command(
    "export", "--warehouse --url --user --password-variable --connections"
)
def _export(spark, args):
    """Export the warehouse tables to a relational database."""
    password = os.environ[args.password_variable] if args.password_variable else None
    warehouse.export_tables(
        *_read_warehouse_tables(spark, args),
        Database(args.url, args.user, password, args.connections),
    )


@_register_command("find", "--warehouse --bank --label --theme --days --until --save")
def _find(spark, args):
    """Search stored reviews; defaults to negative reviews from the last 30 days."""
    filters = dict(
        bank=args.bank,
        label=args.label or None,
        theme=args.theme,
        days=args.days,
        until=args.until,
    )
    return warehouse_reports.find_reviews(
        *_read_warehouse_tables(spark, args), **filters
    )


@_register_command("sql", "statement --warehouse --save")
def _sql(spark, args):
    """Run a SQL query against the warehouse."""
    return warehouse_reports.run_sql(
        *_read_warehouse_tables(spark, args), args.statement
    )


@_register_command("query", "name --data --save")
def _query(spark, args):
    """Run a predefined query against a data directory."""
    return queries.get_queries_by_name()[args.name](spark, args.data)


@_register_command("stream-ingest", f"{_STREAM_OPTIONS} --registry")
def _stream_ingest(spark, args):
    """Stream landed app-store responses into a typed review table."""
    stages.ingest_payloads(
        spark,
        _stream_source(args),
        args.output,
        _read_resource(spark, args, "registry"),
    ).awaitTermination()
    return stages.entries_table(spark, args.output).read()


@_register_command("stream-clean", f"{_STREAM_OPTIONS} --translations")
def _stream_clean(spark, args):
    """Update the clean stage as raw reviews arrive."""
    stages.clean_reviews(
        spark,
        _stream_source(args),
        args.output,
        _read_resource(spark, args, "translations"),
    ).awaitTermination()
    return stages.read_clean_reviews(spark, args.output)


@_register_command(
    "stream-enrich",
    f"{_STREAM_OPTIONS} --translations --lexicon --classifier --batch-size --theme-rules",
)
def _stream_enrich(spark, args):
    """Enrich raw reviews with sentiment scores and themes as they arrive."""
    tables = {
        name: _read_resource(spark, args, name)
        for name in ("translations", "lexicon", "theme_rules")
    }
    query = stages.enrich_reviews(
        spark,
        _stream_source(args),
        args.output,
        classifier=_load_classifier(spark, args),
        **tables,
    )
    query.awaitTermination()
    return stages.read_enriched_reviews(spark, args.output)


@_register_command("stream-load", f"{_STREAM_OPTIONS} --warehouse --registry")
def _stream_load(spark, args):
    """Load final-stage rows into the warehouse as they arrive."""
    review_warehouse = Warehouse(spark, args.warehouse)
    load_reviews(
        review_warehouse,
        _stream_source(args),
        args.output,
        _validate_registry(spark, args),
    ).awaitTermination()
    return review_warehouse.reviews.read()


@_register_command("stream-alerts", _STREAM_OPTIONS)
def _stream_alerts(spark, args):
    """Update daily sentiment and alerts per bank as final-stage rows arrive."""
    monitoring.watch_daily_sentiment(
        spark, _stream_source(args), args.output
    ).awaitTermination()
    return (
        monitoring.daily_table(spark, args.output)
        .read()
        .filter("alert")
        .orderBy("review_date", ascending=False)
    )


@_register_command("stream-board", _STREAM_OPTIONS)
def _stream_dashboard(spark, args):
    """Update the ranking of each bank's satisfaction drivers and pain points as final-stage rows arrive."""
    monitoring.watch_pain_points(
        spark, _stream_source(args), args.output
    ).awaitTermination()
    return monitoring.theme_ranking_table(spark, args.output).read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, save=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:30}{description}" for name, description in _query_descriptions().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print a result preview and row counts, and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        result = args.run(spark, args)
    except (ConnectionError, FileNotFoundError, ValueError) as error:
        print(f"starsift: {error}", file=sys.stderr)
        return 1
    result_df, counts = (
        (result.rows, result.counts)
        if isinstance(result, JobResult)
        else (result, None)
    )
    if args.save:
        result_df = write_table(result_df, args.save)
    if result_df is not None and args.show:
        result_df.show(args.show, truncate=50)
    if counts:
        print(json.dumps(counts))
    return 0
