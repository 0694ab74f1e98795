"""Run streaming queries concurrently, with restarts, graceful shutdown and progress logging."""

import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowtally.paths import SharedPath
from flowtally.session import limit_listing_parallelism
from flowtally.streaming.progress import ProgressLog

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2
_POLLS_PER_PROGRESS_CHECK = 25
_MARKER_POLL_SECONDS = 2
_MAX_BACKOFF_SECONDS = 300


class StreamsFailed(RuntimeError):
    """Raised when one or more streams fail. ``errors`` maps each stream name to its last error."""

    def __init__(self, errors: Mapping[str, BaseException]):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)


def supervise(
    spark: SparkSession,
    starters: Mapping[str, Callable[[], StreamingQuery]],
    *,
    restarts: int = 0,
    pause_seconds: float = 5.0,
    stop: threading.Event | None = None,
    progress: ProgressLog | None = None,
) -> dict[str, int]:
    """Start the named streams, wait for all to terminate and return each one's restart count.

    A failed stream is restarted from its checkpoint with exponential backoff, up to ``restarts``
    consecutive times without completing a batch. A stream that exhausts its restarts leaves the
    others running and is reported in a ``StreamsFailed`` at the end. Setting ``stop`` stops all
    streams after their current batch. Batch progress is recorded in ``progress``.
    """
    stop = stop or threading.Event()
    run_stream = inheritable_thread_target(spark)(_run_with_restarts)
    with limit_listing_parallelism(spark), ThreadPoolExecutor(
        max_workers=max(1, len(starters))
    ) as pool:
        futures = {
            name: pool.submit(
                run_stream, name, start, restarts, pause_seconds, stop, progress
            )
            for name, start in starters.items()
        }
        try:
            errors = {
                name: future.exception()
                for name, future in futures.items()
                if future.exception()
            }
        except KeyboardInterrupt:
            stop.set()
            raise
    if errors:
        raise StreamsFailed(errors) from next(iter(errors.values()))
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def stop_when_present(marker: SharedPath, stop: threading.Event) -> Iterator[None]:
    """Set ``stop`` when the marker file appears. On a cluster, a signal would kill Spark mid-batch."""
    exited = threading.Event()

    def poll_marker() -> None:
        while not exited.wait(_MARKER_POLL_SECONDS):
            if marker.exists():
                stop.set()

    threading.Thread(target=poll_marker, daemon=True).start()
    try:
        yield
    finally:
        exited.set()


def stop_gracefully(query: StreamingQuery) -> None:
    """Wait for the in-progress batch to commit, then stop the query."""
    last_timestamp = _last_progress_timestamp(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and _last_progress_timestamp(query) == last_timestamp
    ):
        time.sleep(_POLL_SECONDS / 10)
    query.stop()


def _run_with_restarts(
    name: str,
    start: Callable[[], StreamingQuery],
    restarts: int,
    pause_seconds: float,
    stop: threading.Event,
    progress: ProgressLog | None,
) -> int:
    consecutive_failures = 0
    for restart_count in count():
        log.info("starting %s", name)
        query = None
        try:
            query = start()
            _await_termination(query, stop, progress)
        except Exception:
            log.exception("%s failed", name)
            if query and any(report.numInputRows for report in query.recentProgress):
                consecutive_failures = 0
            backoff_seconds = min(
                pause_seconds * 2**consecutive_failures, _MAX_BACKOFF_SECONDS
            )
            if consecutive_failures == restarts or stop.wait(backoff_seconds):
                raise
            consecutive_failures += 1
        else:
            log.info("%s ended", name)
            return restart_count


def _await_termination(
    query: StreamingQuery, stop: threading.Event, progress: ProgressLog | None
) -> None:
    poll_counter = count(1)
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if stop.is_set():
                stop_gracefully(query)
            elif progress and next(poll_counter) % _POLLS_PER_PROGRESS_CHECK == 0:
                progress.catch_up(query)
    finally:
        query.stop()
        if progress:
            progress.catch_up(query)


def _last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress["timestamp"] if progress else None
