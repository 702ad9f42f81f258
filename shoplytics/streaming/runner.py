"""Running a streaming query until it has caught up, or for a bounded time."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


POLL_SECONDS = 0.5


@dataclass
class RunReport:
    """What one bounded run of a stream did."""

    started_at: float
    seconds: float
    batches: int
    input_rows: int
    caught_up: bool


def run_available(writer: DataStreamWriter, timeout: float | None = None) -> tuple[StreamingQuery, RunReport]:
    """Process everything available now, then stop; stop early after ``timeout`` seconds.

    The batch that runs when the time is up is finished first, so every run makes
    progress, however short its time; bound the batches to keep that wait short. The next
    run resumes from the checkpoint.
    """
    started = time.time()
    query = writer.trigger(availableNow=True).start()
    # Spark keeps the latest progress reports only, so they are gathered while the stream runs.
    rows: dict[int, int] = {}

    def note() -> int:
        rows.update({p["batchId"]: int(p.get("numInputRows", 0)) for p in query.recentProgress})
        return len(rows)

    caught_up, finished_in_time = False, None
    while not caught_up:
        caught_up = bool(query.awaitTermination(POLL_SECONDS))
        finished = note()
        if timeout is not None and time.time() - started >= timeout and not caught_up:
            if finished_in_time is None:
                finished_in_time = finished
            elif finished > finished_in_time:
                query.stop()
                break
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
    note()
    report = RunReport(
        started_at=started,
        seconds=time.time() - started,
        batches=sum(1 for n in rows.values() if n > 0),
        input_rows=sum(rows.values()),
        caught_up=caught_up,
    )
    return query, report
