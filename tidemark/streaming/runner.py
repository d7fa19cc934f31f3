"""Running streaming queries to an end: stop when the input goes quiet, or after a bounded run.

``run_until_idle`` watches the query's progress reports. An idle trigger (one
that finds no new input) only reports progress when
``spark.sql.streaming.noDataProgressEventInterval`` is shorter than the
trigger interval, so the runner sets it to 0 before starting. Idle triggers
repeat the last batch id and are told apart by their timestamps. A trigger
whose input is all rejected payloads still has input, so it is not idle. The
runner stops only its own query; the session and other queries keep running.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass
class RunReport:
    """What one run did: triggers seen, input rows per trigger, and why it stopped."""
    triggers: int = 0
    input_rows: list = field(default_factory=list)
    batch_ids: list = field(default_factory=list)
    stopped_idle: bool = False


class Watch:
    """Follows a query's progress reports and says when to stop it."""

    def __init__(self, idle_triggers: int, max_triggers: int | None = None):
        self.idle_triggers, self.max_triggers = idle_triggers, max_triggers
        self.report, self.seen, self.idle = RunReport(), set(), 0

    def done(self, progress: list) -> bool:
        """Take in the reports that are new among ``progress``; true once the run is over."""
        for p in progress:
            stamp = (p["batchId"], p["timestamp"])
            if stamp in self.seen:
                continue
            self.seen.add(stamp)
            self.report.triggers += 1
            self.report.input_rows.append(p["numInputRows"])
            self.report.batch_ids.append(p["batchId"])
            self.idle = 0 if p["numInputRows"] else self.idle + 1
            self.report.stopped_idle = self.idle >= self.idle_triggers
            if self.report.stopped_idle or self.report.triggers == self.max_triggers:
                return True
        return False


def run_until_idle(spark: SparkSession, start, idle_triggers: int = 2, timeout_seconds: float | None = None,
                   max_triggers: int | None = None, poll_seconds: float = 0.1) -> RunReport:
    """Start a query with ``start()`` and stop it after ``idle_triggers`` consecutive idle triggers.

    With ``max_triggers`` the run also stops after that many triggers (a
    bounded run). ``start`` must return a started query with a
    processing-time trigger long enough to poll between triggers. Errors of
    the query are raised here.
    """
    spark.conf.set("spark.sql.streaming.noDataProgressEventInterval", "0")
    watch, deadline = Watch(idle_triggers, max_triggers), time.monotonic() + (timeout_seconds or float("inf"))
    query: StreamingQuery = start()
    last = None
    try:
        while query.isActive and time.monotonic() <= deadline:
            # All recent reports are fetched only when there is a new one: they are many, and batches run in this process too.
            newest = query.lastProgress
            stamp = newest and (newest["batchId"], newest["timestamp"])
            if stamp != last and watch.done(query.recentProgress):
                break
            last = stamp
            time.sleep(poll_seconds)
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise StreamFailed(_cause(str(error))) from error
    return watch.report


class StreamFailed(RuntimeError):
    """A streaming run ended with an error; the message is the error raised inside the batch."""


def _cause(message: str) -> str:
    # A batch function's exception reaches the caller as the text of its traceback; keep its last line.
    for line in reversed(message.splitlines()):
        line = line.strip()
        if line and not line.startswith(("at ", "File ", "...", "~", "^")) and "Error:" in line.split(" ")[0]:
            return line
    return message.splitlines()[0] if message else "streaming query failed"
