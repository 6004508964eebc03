"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timedelta
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from jamcast import schemas
from jamcast.functions.speed import ROAD_CLASS_FILLS
from jamcast.jobs import maintenance, recovery, transfer
from jamcast.jobs.end_to_end import run_forecast_pipeline
from jamcast.jobs.forecast import forecast, forecast_sensors
from jamcast.jobs.train import (
    retrain_weak_models,
    train,
    train_by_road_class,
    train_shared_model,
)
from jamcast.operators.messages import TimeSource
from jamcast.operators.models import get_latest_accepted_models
from jamcast.operators.samples import TrainingSettings
from jamcast.operators.windows import SLIDE_SECONDS, WINDOW_SECONDS
from jamcast.plans.catalog import get_named_queries
from jamcast.session import build_session
from jamcast.sources.store import Store
from jamcast.sources.tables import stream_files
from jamcast.sources.topic import Topic, read_messages
from jamcast.streaming import alerts, ingest, live, service
from jamcast.streaming.runner import BATCH_INTERVAL

Command = Callable[[SparkSession, Namespace], DataFrame | None]
Options = dict[str, dict[str, Any]]

_COMMANDS: dict[str, tuple[Command, Options]] = {}


def _path_option(flag: str, help_text: str, required: bool = True) -> Options:
    return {flag: {"required": required, "metavar": "PATH", "help": help_text}}


_STORE_OPTION = _path_option("--store", "folder of the stored tables")
_READINGS_OPTION = _path_option("--readings", "Parquet table of vehicle readings")
_DUMP_OPTION = _path_option("--dump", "Parquet dump of the key-value store")
_SERIES_OPTION = _path_option(
    "--series", "Parquet series to use instead of the store's", required=False
)
_TARGET_OPTIONS = _path_option(
    "--relations", "Parquet table of neighbour lists"
) | _path_option("--targets", "Parquet table of the sensors to model")
_OUTPUT_OPTION = _path_option(
    "--output", "new folder for the result; else it is printed", required=False
)
_TOPIC_OPTIONS: Options = {
    "--topic": {
        "required": True,
        "help": "folder of message files, or name of a Kafka topic",
    },
    "--format": {
        "default": "parquet",
        "help": "kafka, or a file format (default: parquet)",
    },
    "--option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "option for the connector",
    },
}
_BATCH_SIZE_OPTION: Options = {
    "--batch-size": {"type": int, "help": "most records or files per batch"}
}
_MODELS_OPTION = _path_option(
    "--models", "Parquet models to use instead of the store's", required=False
)
_AS_OF_OPTION: Options = {
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "UTC; default: the newest minute",
    }
}
_INTERVAL_OPTION: Options = {
    "--interval": {"default": BATCH_INTERVAL, "help": "default: %(default)s"}
}
_STREAM_OPTIONS: Options = {
    **_TOPIC_OPTIONS,
    **_STORE_OPTION,
    **_INTERVAL_OPTION,
    **_BATCH_SIZE_OPTION,
    **_path_option("--checkpoint", "default: a folder in the store", required=False),
    "--once": {
        "action": "store_true",
        "help": "end when the available messages are done",
    },
}
_TRAINING_OPTIONS: Options = {
    f"--{name.replace('_', '-')}": {
        "type": type(value),
        "default": value,
        "help": "default: %(default)s",
    }
    for name, value in asdict(TrainingSettings()).items()
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="jamcast", description="Road congestion forecasting."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)

    result = args.command(spark or build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show()


def _register_command(name: str, options: Options) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, options)
        return command

    return register


@_register_command("publish", _READINGS_OPTION | _TOPIC_OPTIONS)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of readings as wire messages."""
    counts = transfer.publish_readings(
        _read_parquet(spark, args.readings, schemas.READINGS), _build_topic(args)
    )
    print(f"Published {counts.n_published} readings and left out {counts.n_left_out}.")


@_register_command(
    "ingest",
    _STREAM_OPTIONS
    | {
        "--time": {"choices": get_args(TimeSource), "default": "sent_at"},
        "--also": {
            "nargs": "+",
            "choices": ("alerts", "forecasts", "accuracy"),
            "default": (),
        },
    },
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream messages into the series, and optionally update live results."""
    store = Store(spark, args.store)
    downstream_sinks = [alerts.make_alert_sink(store)] if "alerts" in args.also else []
    if any(output_flags := [name in args.also for name in ("forecasts", "accuracy")]):
        downstream_sinks.append(
            live.prediction_follower(
                store, store.registry.current_models, *output_flags
            )
        )
    ingest.start_ingest(
        read_messages(spark, _build_topic(args)),
        store,
        args.checkpoint,
        None if args.once else args.interval,
        args.time,
        downstream_sinks,
    ).awaitTermination()


@_register_command(
    "ingest-packed",
    _STREAM_OPTIONS
    | {
        "--window": {"type": int, "default": WINDOW_SECONDS, "metavar": "SECONDS"},
        "--slide": {"type": int, "default": SLIDE_SECONDS, "metavar": "SECONDS"},
    },
)
def _ingest_packed(spark: SparkSession, args: Namespace) -> None:
    """Stream messages into the packed layout, one sliding window per minute."""
    ingest.start_packed_ingest(
        read_messages(spark, _build_topic(args)),
        Store(spark, args.store),
        args.checkpoint,
        None if args.once else args.interval,
        args.window,
        args.slide,
    ).awaitTermination()


@_register_command(
    "train",
    _STORE_OPTION
    | _TARGET_OPTIONS
    | _SERIES_OPTION
    | _AS_OF_OPTION
    | _TRAINING_OPTIONS
    | _OUTPUT_OPTION,
)
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and evaluate one model per target, publishing those above the accuracy threshold."""
    store = Store(spark, args.store)
    as_of = args.as_of or (None if args.series else store.series.newest_minute())
    return train(
        _load_series(store, args),
        *_load_relations_and_targets(spark, args),
        store,
        as_of,
        _build_training_settings(args),
    )


@_register_command(
    "train-by-class",
    _STORE_OPTION
    | _TARGET_OPTIONS
    | _path_option("--monitors", "Parquet register of sensors and their road classes")
    | {
        "--class-fill": {
            "action": "append",
            "metavar": "CLASS=SPEED",
            "help": "default: highway=120",
        }
    }
    | _SERIES_OPTION
    | _AS_OF_OPTION
    | _TRAINING_OPTIONS
    | _OUTPUT_OPTION,
)
def _train_by_class(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train models and forecast, imputing missing speeds by road class."""
    store = Store(spark, args.store)
    monitors = _read_parquet(spark, args.monitors, schemas.MONITORS)
    fill_speeds = {
        name: float(speed)
        for name, speed in _parse_key_value_pairs(args.class_fill).items()
    }
    tables = (
        _load_series(store, args),
        *_load_relations_and_targets(spark, args),
        monitors,
    )
    return train_by_road_class(
        *tables,
        store,
        fill_speeds or ROAD_CLASS_FILLS,
        args.as_of,
        _build_training_settings(args),
    )


@_register_command(
    "retrain-weak", _STORE_OPTION | _TARGET_OPTIONS | _SERIES_OPTION | _OUTPUT_OPTION
)
def _retrain_weak(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain missing and low-accuracy models on the full history, promoting those that improve."""
    store = Store(spark, args.store)
    return retrain_weak_models(
        _load_series(store, args), *_load_relations_and_targets(spark, args), store
    )


@_register_command(
    "train-shared", _STORE_OPTION | _TARGET_OPTIONS | _SERIES_OPTION | _OUTPUT_OPTION
)
def _train_shared(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and save the network-wide fallback model."""
    store = Store(spark, args.store)
    return train_shared_model(
        _load_series(store, args), *_load_relations_and_targets(spark, args), store
    )


@_register_command(
    "forecast",
    _path_option("--requests", "Parquet table of requests")
    | _STORE_OPTION
    | _SERIES_OPTION
    | _MODELS_OPTION
    | _OUTPUT_OPTION,
)
def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate and store forecasts for a table of requests."""
    store = Store(spark, args.store)
    requests = _read_parquet(spark, args.requests, schemas.REQUESTS)
    return forecast(
        requests, _load_series(store, args), _load_models(store, args), store
    )


@_register_command(
    "forecast-sensors",
    {
        "sensors": {"nargs": "+", "metavar": "SENSOR"},
        "--time": {"required": True, "help": "UTC, such as '2025-6-5 0:00:00'"},
    }
    | _STORE_OPTION
    | _SERIES_OPTION
    | _MODELS_OPTION
    | _OUTPUT_OPTION,
)
def _forecast_sensors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast the given sensors at one timestamp, and store the levels in the packed layout."""
    store = Store(spark, args.store)
    targets = spark.createDataFrame(
        [(sensor,) for sensor in args.sensors], schemas.TARGETS
    )
    return forecast_sensors(
        targets, args.time, _load_series(store, args), _load_models(store, args), store
    )


@_register_command(
    "run",
    _TOPIC_OPTIONS
    | _STORE_OPTION
    | _TARGET_OPTIONS
    | _TRAINING_OPTIONS
    | _OUTPUT_OPTION,
)
def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the available messages, train, and forecast the next minute."""
    messages = read_messages(spark, _build_topic(args))
    store = Store(spark, args.store)
    return run_forecast_pipeline(
        messages,
        *_load_relations_and_targets(spark, args),
        store,
        _build_training_settings(args),
    )


@_register_command(
    "serve",
    _TOPIC_OPTIONS
    | _path_option("--requests", "folder in which Parquet files of requests arrive")
    | _STORE_OPTION
    | _TARGET_OPTIONS
    | _INTERVAL_OPTION
    | _BATCH_SIZE_OPTION
    | {
        "--retrain-minutes": {
            "type": int,
            "default": 60,
            "help": "default: %(default)s",
        }
    }
    | _TRAINING_OPTIONS,
)
def _serve(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion, periodic retraining and request serving concurrently until stopped."""
    with service.start_service(
        read_messages(spark, _build_topic(args)),
        stream_files(spark, args.requests, schemas.REQUESTS),
        *_load_relations_and_targets(spark, args),
        Store(spark, args.store),
        args.interval,
        timedelta(minutes=args.retrain_minutes),
        _build_training_settings(args),
    ) as running_service:
        running_service.run_until()


@_register_command("backfill", _READINGS_OPTION | _STORE_OPTION)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Aggregate uploaded logs by minute and upsert them into the series."""
    readings = _read_parquet(spark, args.readings, schemas.READINGS)
    transfer.backfill_series(readings, Store(spark, args.store))


@_register_command(
    "recover",
    _TOPIC_OPTIONS
    | _READINGS_OPTION
    | _STORE_OPTION
    | _path_option("--checkpoint", "default: a folder in the store", required=False)
    | {"--batch-messages": {"type": int, "default": recovery.BATCH_MESSAGES}},
)
def _recover(spark: SparkSession, args: Namespace) -> None:
    """Ingest a backlog in bounded batches, concurrently with backfill and compaction."""
    readings = _read_parquet(spark, args.readings, schemas.READINGS)
    store = Store(spark, args.store)
    recovery.recover(
        _build_topic(args), readings, store, args.checkpoint, args.batch_messages
    )


@_register_command("import-series", _DUMP_OPTION | _STORE_OPTION)
def _import_series(spark: SparkSession, args: Namespace) -> None:
    """Load packed minute totals into the series."""
    transfer.import_packed_series(
        _read_parquet(spark, args.dump, schemas.PACKED), Store(spark, args.store)
    )


@_register_command("import-forecasts", _DUMP_OPTION | _STORE_OPTION)
def _import_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Load forecasts keyed by raw request strings."""
    transfer.import_forecast_dump(
        _read_parquet(spark, args.dump, schemas.PACKED), Store(spark, args.store)
    )


@_register_command(
    "export-series",
    _STORE_OPTION | _path_option("--output", "new folder for the packed rows"),
)
def _export_series(spark: SparkSession, args: Namespace) -> None:
    """Write the series in the packed layout."""
    transfer.export_packed_series(Store(spark, args.store).series.read(), args.output)


@_register_command("compact", _STORE_OPTION | _OUTPUT_OPTION)
def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact small files in the closed daily partitions of the series."""
    return maintenance.compact_closed_days(Store(spark, args.store))


@_register_command(
    "expire",
    _STORE_OPTION | {"--cutoff": {"type": datetime.fromisoformat, "required": True}},
)
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Expire series rows and model versions that are not needed at or after a UTC cutoff."""
    maintenance.expire_history(Store(spark, args.store), args.cutoff)


@_register_command("unused", _STORE_OPTION)
def _list_unused(spark: SparkSession, args: Namespace) -> None:
    """List directories from superseded writes that can be cleaned up."""
    for table in Store(spark, args.store).tables():
        for folder in table.unused_folders():
            print(folder)


@_register_command(
    "query",
    {
        "name": {
            "choices": get_named_queries(),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        }
    }
    | _path_option("--data", "folder of the input tables")
    | _OUTPUT_OPTION,
)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return get_named_queries()[args.name](spark, args.data)


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _load_series(store: Store, args: Namespace) -> DataFrame:
    return (
        _read_parquet(store.spark, args.series, schemas.SERIES)
        if args.series
        else store.series.read()
    )


def _load_models(store: Store, args: Namespace) -> DataFrame:
    if args.models:
        return get_latest_accepted_models(
            _read_parquet(store.spark, args.models, schemas.MODELS)
        )
    return store.registry.current_models()


def _load_relations_and_targets(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    relations = _read_parquet(spark, args.relations, schemas.RELATIONS)
    return relations, _read_parquet(spark, args.targets, schemas.TARGETS)


def _build_topic(args: Namespace) -> Topic:
    return Topic(
        args.topic,
        args.format,
        _parse_key_value_pairs(args.option),
        getattr(args, "batch_size", None),
    )


def _parse_key_value_pairs(options: Sequence[str] | None) -> dict[str, str]:
    return dict(option.split("=", 1) for option in options or ())


def _build_training_settings(args: Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{name: getattr(args, name) for name in asdict(TrainingSettings())}
    )
