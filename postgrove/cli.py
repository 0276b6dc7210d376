"""Topic clusters and user profiles from short social posts.

Locations may be local paths or URLs of any file system that Spark is set up for.
"""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, substring_index

from postgrove import defaults
from postgrove.clustering.centre_table import CentreTable
from postgrove.clustering.classifier import Classifier
from postgrove.jobs import clustering, corpus, end_to_end, features, reports, users
from postgrove.operators.cleaning import Cleaner, build_corpus_lexicon
from postgrove.operators.keywords import Keywords
from postgrove.operators.lemmas import with_plurals
from postgrove.operators.tfidf import densify
from postgrove.plans.catalog import discover_queries
from postgrove.sources import csv_files, messages, tables
from postgrove.streaming import archive, capture, centres, enrich, profiles, trends

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark delete intermediate checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Handler = Callable[[SparkSession, Namespace], DataFrame | None]

# ``add_argument`` keyword arguments for every CLI argument, shared by all subcommands.
ARGUMENTS: dict[str, dict] = {
    "algorithm": {"type": str.lower, "choices": list(clustering.ALGORITHMS)},
    "captures": {"help": "folder of plain or gzip JSON-lines files"},
    "corpus": {"help": "CSV files of post id, user id and text"},
    "data": {"help": "folder of Parquet tables named TABLE.parquet"},
    "features": {"help": "Parquet feature table"},
    "inbox": {"help": "folder in which the input files arrive"},
    "model": {"help": "folder of a saved k-means model"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "output": {"help": "folder to write to"},
    "predictions": {"help": "Parquet predictions table"},
    "records": {"help": "Parquet table of record_id, dump_name and csv_record"},
    "report": {
        "choices": list(reports.REPORTS),
        "metavar": "report",
        "help": "one of %(choices)s",
    },
    "user_id": {"type": users.parse_user_id},
    "--auto-size": {
        "action": "store_true",
        "help": "use one bucket per distinct token",
    },
    "--csv": {
        "action": "store_true",
        "help": "the records are CSV files, one for each dump",
    },
    "--decay": {
        "type": float,
        "default": 1.0,
        "help": "weight that the past keeps per batch",
    },
    "--features-column": {"default": "features"},
    "--file-bytes": {
        "type": int,
        "default": defaults.CAPTURE_FILE_BYTES,
        "help": "compressed",
    },
    "--fill-files": {
        "action": "store_true",
        "help": "keep filling a file across batches and runs",
    },
    "--final": {
        "action": "store_true",
        "help": "publish the open file of --fill-files at the end",
    },
    "--find-k": {
        "action": "store_true",
        "help": "choose k from 10, 20, ..., 100 by silhouette",
    },
    "--header": {"action": "store_true", "help": "every CSV file starts with a header"},
    "--interval": {"help": "keep running, with a batch every '5 minutes' or the like"},
    "--k": {"type": int, "default": defaults.K, "help": "number of clusters"},
    "--keywords": {
        "nargs": "+",
        "help": "words to track; by default the languages' stop words",
    },
    "--languages": {"nargs": "+", "default": [defaults.CAPTURE_LANGUAGE]},
    "--lexicon": {
        "help": "Parquet table of form and lemma; by default made from the corpus"
    },
    "--lines": {
        "action": "store_true",
        "help": "the inbox gets JSON lines, not Parquet messages",
    },
    "--max-iter": {"type": int, "default": defaults.MAX_ITER},
    "--max-posts-per-file": {"type": int},
    "--num-features": {
        "type": int,
        "default": defaults.NUM_FEATURES,
        "help": "buckets per vector",
    },
    "--plurals": {
        "action": "store_true",
        "help": "add regular English plurals to the lexicon",
    },
    "--prediction-column": {"default": "prediction"},
    "--save": {"help": "write the whole result to this Parquet folder"},
    "--slices": {"action": "store_true", "help": "also write nested random slices"},
    "--start-from": {
        "help": "Parquet table of posts captured earlier, to fill a new archive"
    },
    "--stop-languages": {"nargs": "+", "default": defaults.STOP_LANGUAGES},
    "--stop-words": {
        "help": "Parquet table of word and lang; by default MLlib's lists"
    },
    "--tokens-column": {"default": "tokens"},
    "--user-column": {"default": "user_id"},
    "--word-report": {
        "action": "store_true",
        "help": "also write every cluster's word list",
    },
}
CLEANING_OPTIONS = "--stop-words --stop-languages --lexicon --plurals"
COLUMN_OPTIONS = "--user-column --tokens-column --features-column --prediction-column"

COMMANDS: dict[str, tuple[Handler, list[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    """Register a subcommand handler; its docstring is the help text and its result is printed."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, " ".join(arguments).split()
        return handler

    return register


def _table(spark: SparkSession, schema_name: str, path: str) -> DataFrame:
    return spark.read.schema(tables.SCHEMAS[schema_name]).parquet(path)


def _read_input_stream(
    spark: SparkSession, args: Namespace, schema_name: str = "stream_messages"
) -> DataFrame:
    return tables.stream_parquet(spark, args.inbox, tables.SCHEMAS[schema_name])


def _save_if_requested(result: DataFrame, args: Namespace) -> DataFrame:
    return tables.write_table(result, args.save) if args.save else result


def _stop_words(
    spark: SparkSession, args: Namespace, languages: Sequence[str]
) -> DataFrame:
    if args.stop_words:
        return _table(spark, "stop_words", args.stop_words)
    return tables.load_builtin_stop_words(spark, languages)


def _build_cleaner(spark: SparkSession, args: Namespace) -> Cleaner:
    lexicon = _table(spark, "lemma_lexicon", args.lexicon) if args.lexicon else None
    if args.lexicon and args.plurals:
        lexicon = with_plurals(lexicon)
    return Cleaner(
        _stop_words(spark, args, args.stop_languages), lexicon, args.stop_languages
    )


def _get_column_names(args: Namespace) -> tables.ColumnNames:
    return tables.ColumnNames(
        args.user_column,
        args.tokens_column,
        args.features_column,
        args.prediction_column,
    )


def _read_feature_table(spark: SparkSession, args: Namespace) -> DataFrame:
    return tables.read_features(spark, args.features, _get_column_names(args))


def _read_records(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.csv:
        return _table(spark, "dump_records", args.records)
    dump_name = substring_index("file", "/", -1).alias("dump_name")
    return csv_files.read_records(spark, args.records).select(dump_name, "csv_record")


@_register_command("import-csv", "corpus output --header")
def _import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse CSV files into typed posts and quarantine malformed lines."""
    return corpus.count_imported_rows(
        corpus.import_csv(spark, args.corpus, args.output, args.header)
    )


@_register_command("lexicon", "corpus output --header")
def _lexicon(spark: SparkSession, args: Namespace) -> None:
    """Write a lexicon built from the corpus vocabulary, e.g. for cleaning streams."""
    with corpus.corpus_posts(spark, args.corpus, args.output, args.header) as posts:
        build_corpus_lexicon(posts).write.parquet(args.output)


@_register_command(
    "features",
    "corpus output --num-features --auto-size --slices --header",
    CLEANING_OPTIONS,
)
def _features(spark: SparkSession, args: Namespace) -> None:
    """Clean a CSV corpus and write its tokens and TF-IDF vectors."""
    write_fn = (
        features.write_sliced_features if args.slices else features.write_features
    )
    with corpus.corpus_posts(spark, args.corpus, args.output, args.header) as posts:
        write_fn(
            posts,
            args.output,
            _build_cleaner(spark, args),
            args.num_features,
            args.auto_size,
        )


@_register_command("quick-features", "corpus output --header")
def _quick_features(spark: SparkSession, args: Namespace) -> None:
    """Write 20-bucket vectors of uncleaned posts for quick clustering experiments."""
    features.quick_features(spark, args.corpus, args.output, args.header)


@_register_command("densify", "features output", COLUMN_OPTIONS)
def _densify(spark: SparkSession, args: Namespace) -> None:
    """Write a feature table with dense vectors, for tools that need them."""
    _get_column_names(args).restore(
        densify(_read_feature_table(spark, args))
    ).write.parquet(args.output)


@_register_command(
    "cluster",
    "algorithm features output --k --max-iter --find-k --word-report",
    COLUMN_OPTIONS,
)
def _cluster(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Cluster a feature table and write each post's cluster assignment."""
    job_args = (spark, args.algorithm, args.features, args.output)
    column_names = _get_column_names(args)
    scores = None
    if args.find_k:
        scores = clustering.run_k_search(
            *job_args, max_iter=args.max_iter, names=column_names
        )
    else:
        clustering.run_clustering(*job_args, args.k, args.max_iter, column_names)
    if args.word_report:
        predictions = spark.read.parquet(f"{args.output}/{clustering.PREDICTIONS}")
        clustering.write_word_report(column_names.adopt(predictions), args.output)
    return scores


@_register_command("cluster-slices", "features output --k", COLUMN_OPTIONS)
def _cluster_slices(spark: SparkSession, args: Namespace) -> None:
    """Run k-means on a feature table and on each of its random slices."""
    clustering.cluster_slices(_read_feature_table(spark, args), args.output, args.k)


@_register_command("fit-slice", "features model --k", COLUMN_OPTIONS)
def _fit_slice(spark: SparkSession, args: Namespace) -> None:
    """Fit k-means on a random slice of a feature table and save the model."""
    clustering.fit_on_slice(_read_feature_table(spark, args), args.model, args.k)


@_register_command("assign", "model features output", COLUMN_OPTIONS)
def _assign(spark: SparkSession, args: Namespace) -> None:
    """Assign posts to clusters with a saved model and write the predictions."""
    clustering.run_assignment(
        spark, args.model, args.features, args.output, _get_column_names(args)
    )


@_register_command("classify-user", "predictions user_id --user-column")
def _classify_user(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a user's top ten clusters by post count."""
    return users.classify_user(
        spark, args.predictions, args.user_id, user_column=args.user_column
    )


@_register_command("report", "report predictions --save", COLUMN_OPTIONS)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Describe or score the clusters and users of a predictions table."""
    return _save_if_requested(
        reports.run_report(
            spark, args.report, args.predictions, _get_column_names(args)
        ),
        args,
    )


@_register_command("profile", "corpus output --k", CLEANING_OPTIONS)
def _profile(spark: SparkSession, args: Namespace) -> None:
    """Write the features, predictions and user profiles of a CSV corpus."""
    cleaner = _build_cleaner(spark, args)
    user_profiles = end_to_end.profile_users(
        spark, args.corpus, args.output, cleaner, args.k
    )
    user_profiles.write.parquet(f"{args.output}/profiles")


@_register_command("vet-dumps", "records output --csv")
def _validate_dumps(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse raw CSV records into typed posts and quarantine invalid records."""
    result = corpus.validate_dumps(_read_records(spark, args), args.output)
    return result.quarantine.groupBy("dump_name", "reason").count()


@_register_command("cluster-dumps", "records output --csv --k", CLEANING_OPTIONS)
def _cluster_dumps(spark: SparkSession, args: Namespace) -> None:
    """Clean and cluster each raw dump independently, with 131072 buckets."""
    end_to_end.cluster_dumps(
        _read_records(spark, args), args.output, _build_cleaner(spark, args), k=args.k
    )


@_register_command(
    "capture",
    "inbox output --languages --keywords --stop-words --lines --interval",
    "--max-posts-per-file --file-bytes --fill-files --final",
)
def _capture(spark: SparkSession, args: Namespace) -> None:
    """Filter incoming posts by language and keyword and write them to gzip JSON-lines files."""
    if args.keywords:
        rows = [(keyword,) for keyword in args.keywords]
        keywords = Keywords(
            tables.create_local_table(spark, rows, tables.SCHEMAS["track_keywords"])
        )
    else:
        stop_words = _stop_words(spark, args, args.languages)
        keywords = Keywords.from_stop_words(stop_words, args.languages)
    capture.capture(
        (
            messages.stream_lines(spark, args.inbox)
            if args.lines
            else _read_input_stream(spark, args)
        ),
        args.output,
        languages=args.languages,
        keywords=keywords,
        max_posts_per_file=args.max_posts_per_file,
        file_bytes=args.file_bytes,
        fill_files=args.fill_files,
        final=args.final,
        interval=args.interval,
    )


@_register_command("view", "captures --save")
def _view(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the author name and text of captured posts."""
    return _save_if_requested(messages.view_captured(spark, args.captures), args)


@_register_command("add-captures", "captures corpus")
def _add_captures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append captured posts to a CSV corpus, skipping those already present."""
    new_posts = corpus.append_new_captures(
        messages.read_captured(spark, args.captures), args.corpus
    )
    return new_posts.agg(count("*").alias("n_added"))


@_register_command("stream-clean", "inbox output --interval", CLEANING_OPTIONS)
def _stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Append the cleaned tokens of incoming posts to a table."""
    enrich.clean_messages(
        _read_input_stream(spark, args),
        args.output,
        _build_cleaner(spark, args),
        args.interval,
    )


@_register_command(
    "stream-assign",
    "inbox predictions output --num-features --interval",
    CLEANING_OPTIONS,
    COLUMN_OPTIONS,
)
def _stream_assign(spark: SparkSession, args: Namespace) -> None:
    """Assign incoming posts to the clusters of an earlier run."""
    predictions = _get_column_names(args).adopt(spark.read.parquet(args.predictions))
    classifier = Classifier.from_clustered(predictions, args.num_features)
    cleaner = _build_cleaner(spark, args)
    enrich.assign_messages(
        _read_input_stream(spark, args), args.output, cleaner, classifier, args.interval
    )


@_register_command("stream-volume", "inbox output --interval")
def _stream_volume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count incoming posts per hour and language."""
    volume = trends.track_hourly_volume(
        _read_input_stream(spark, args), args.output, args.interval
    )
    return volume.orderBy(desc("hour_start"), "lang")


@_register_command("stream-words", "inbox output --interval", CLEANING_OPTIONS)
def _stream_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the cleaned words of incoming posts per day."""
    cleaner = _build_cleaner(spark, args)
    counts = trends.track_daily_words(
        _read_input_stream(spark, args), args.output, cleaner, args.interval
    )
    return trends.daily_top_words(counts).orderBy(desc("received_on"), "rank")


@_register_command("stream-archive", "inbox output --start-from --interval")
def _stream_archive(spark: SparkSession, args: Namespace) -> None:
    """Maintain an archive with one current row per post."""
    if args.start_from:
        initial_posts = tables.with_author(
            _table(spark, "captured_posts", args.start_from)
        )
        archive.initialize_archive(initial_posts, args.output)
    archive.archive_messages(
        _read_input_stream(spark, args), args.output, args.interval
    )


@_register_command("stream-profiles", "inbox output --interval")
def _stream_profiles(spark: SparkSession, args: Namespace) -> None:
    """Update each user's top cluster as clustered posts arrive."""
    profiles.track_profiles(
        _read_input_stream(spark, args, "clustered_posts"), args.output, args.interval
    )


@_register_command(
    "stream-centres", "inbox predictions output --decay --interval", COLUMN_OPTIONS
)
def _stream_centres(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the centres of an earlier run with incoming feature vectors."""
    initial_centres = CentreTable(
        tables.read_features(spark, args.predictions, _get_column_names(args))
    ).load()
    vectors = _read_input_stream(spark, args, "post_features")
    latest_centres = centres.track_centres(
        vectors, args.output, initial_centres, args.decay, args.interval
    )
    return centres.compute_centre_changes(spark, initial_centres, latest_centres)


@_register_command("query", "name data --save")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a folder of tables."""
    return _save_if_requested(discover_queries()[args.name](spark, args.data), args)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = ArgumentParser(prog="postgrove", description=__doc__)
    parser.add_argument("--app-name", help="name of the Spark application")
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("postgrove").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(args.app_name or f"postgrove {args.command}")
    builder = builder.config(map=SESSION_SETTINGS | dict(args.conf))
    try:
        result = args.handler(
            SparkSession.getActiveSession() or builder.getOrCreate(), args
        )
    except (FileExistsError, ValueError) as error:
        print(f"postgrove: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.show, truncate=False)
    return 0
