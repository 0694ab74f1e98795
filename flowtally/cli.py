"""Run flowtally's streaming jobs, batch tasks and reports."""

import argparse
import inspect
import json
import logging
import signal
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from flowtally.paths import SharedPath
from flowtally.plans.catalog import reports
from flowtally.plans.operations.jobs import JobSettings, SettingsError, run_jobs
from flowtally.plans.operations.registry import JOBS
from flowtally.plans.operations.tasks import TASKS
from flowtally.session import build_session
from flowtally.streaming.progress import ProgressLog
from flowtally.streaming.spec import MAX_BATCH_ROWS, EVERY_MINUTE, UNTIL_DRAINED
from flowtally.streaming.supervisor import StreamsFailed, stop_when_present


def _option(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


_OPTION_KWARGS = {
    "type": _option,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if a job failed and 2 if the settings are invalid."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowtally").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (SettingsError, StreamsFailed) as error:
        print(f"flowtally: {error}", file=sys.stderr)
        return 2 if isinstance(error, SettingsError) else 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    list_parser = subparsers.add_parser("list", help="show the jobs, tasks and reports")
    list_parser.set_defaults(command=_list)

    supervision = argparse.ArgumentParser(add_help=False)
    supervision.add_argument(
        "--restarts", type=int, default=0, help="restarts of a failed job"
    )
    supervision.add_argument("--progress", help="folder in which to record every batch")
    supervision.add_argument(
        "--stop-file", help="stop between batches once this file exists"
    )

    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--option", **_OPTION_KWARGS)

    export = argparse.ArgumentParser(add_help=False)
    export.add_argument(
        "--save", help="new Parquet folder; by default the first rows are shown"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[supervision, options], help="run one streaming job"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--source", required=True, help="a path, kafka://... or socket://..."
    )
    run_parser.add_argument("--source-option", **_OPTION_KWARGS)
    run_parser.add_argument(
        "--output", required=True, help="a path, kafka://... or console"
    )
    run_parser.add_argument("--checkpoint", required=True)
    run_parser.add_argument(
        "--trigger", default=EVERY_MINUTE, help=f"an interval or {UNTIL_DRAINED}"
    )
    run_parser.add_argument(
        "--console-rows",
        type=int,
        default=MAX_BATCH_ROWS,
        help="rows printed per batch",
    )
    run_parser.set_defaults(command=_run)

    run_all_parser = subparsers.add_parser(
        "run-all", parents=[supervision], help="run several jobs"
    )
    run_all_parser.add_argument(
        "settings", type=Path, help="a JSON file with a list of job settings"
    )
    run_all_parser.set_defaults(command=_run_all)

    task_parser = subparsers.add_parser(
        "task", parents=[options], help="run a batch task"
    )
    task_parser.add_argument("name", choices=TASKS, metavar="name")
    task_parser.add_argument("--source", required=True)
    task_parser.add_argument("--output", required=True)
    task_parser.set_defaults(command=_task)

    show_parser = subparsers.add_parser(
        "show", parents=[export], help="read what a job has written"
    )
    show_parser.add_argument("job", choices=JOBS, metavar="job")
    show_parser.add_argument("output")
    show_parser.set_defaults(command=_show)

    progress_parser = subparsers.add_parser(
        "progress", parents=[export], help="read a progress log"
    )
    progress_parser.add_argument("folder")
    progress_parser.set_defaults(command=_progress)

    report_parser = subparsers.add_parser(
        "report", parents=[options, export], help="report on archives"
    )
    report_parser.add_argument("name", choices=reports(), metavar="name")
    report_parser.add_argument("data_dir")
    report_parser.set_defaults(command=_report)
    return parser


def _list(_: argparse.Namespace) -> None:
    job_entry_points = {name: job.start for name, job in JOBS.items()}
    for title, functions in (
        ("Jobs", job_entry_points),
        ("Tasks", TASKS),
        ("Reports", reports()),
    ):
        print(title)
        for name, function in functions.items():
            summary = inspect.getdoc(function).splitlines()[0].replace("``", "")
            print(f"  {name:<32}{summary}")


def _run(arguments: argparse.Namespace) -> None:
    settings = JobSettings(
        arguments.job,
        arguments.source,
        arguments.output,
        arguments.checkpoint,
        arguments.trigger,
        source_options=dict(arguments.source_option),
        options=dict(arguments.option),
        console_rows=arguments.console_rows,
    )
    _supervise_jobs([settings], arguments)


def _run_all(arguments: argparse.Namespace) -> None:
    try:
        jobs = [
            JobSettings(**entry) for entry in json.loads(arguments.settings.read_text())
        ]
    except (OSError, TypeError, ValueError) as error:
        raise SettingsError(f"{arguments.settings}: {error}") from None
    _supervise_jobs(jobs, arguments)


def _supervise_jobs(jobs: list[JobSettings], arguments: argparse.Namespace) -> None:
    spark = build_session("flowtally")
    progress_log = (
        ProgressLog(spark, arguments.progress) if arguments.progress else None
    )
    with ExitStack() as stack:
        stop_event = stack.enter_context(_stop_on_signal())
        if arguments.stop_file:
            stack.enter_context(
                stop_when_present(SharedPath(spark, arguments.stop_file), stop_event)
            )
        run_jobs(
            spark,
            jobs,
            restarts=arguments.restarts,
            stop=stop_event,
            progress=progress_log,
        )


def _task(arguments: argparse.Namespace) -> None:
    _call_with_options(
        TASKS[arguments.name],
        [arguments.source, arguments.output],
        dict(arguments.option),
    )


def _show(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.job)
    _save_or_show(JOBS[arguments.job].result(spark, arguments.output), arguments.save)


def _progress(arguments: argparse.Namespace) -> None:
    progress_df = ProgressLog(build_session("progress"), arguments.folder).read()
    _save_or_show(progress_df.orderBy("started_at", ascending=False), arguments.save)


def _report(arguments: argparse.Namespace) -> None:
    report_df = _call_with_options(
        reports()[arguments.name], [arguments.data_dir], dict(arguments.option)
    )
    _save_or_show(report_df, arguments.save)


def _call_with_options(
    function: Callable, paths: list[str], options: dict[str, Any]
) -> Any:
    """Validate options and parse ISO 8601 dates before starting Spark and calling ``function``."""
    signature = inspect.signature(function)
    try:
        signature.bind(None, *paths, **options)
        date_params = [
            name for name in options if signature.parameters[name].annotation is date
        ]
        options |= {name: date.fromisoformat(options[name]) for name in date_params}
    except (TypeError, ValueError) as error:
        raise SettingsError(f"{function.__name__}: {error}") from None
    return function(build_session(function.__name__), *paths, **options)


def _save_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
