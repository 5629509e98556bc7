"""Alerts for monthly files that have not come in time.

Every entity owes a file for the first of each month. It is due at 22:00 UTC and
waited for until 23:00. The stream keeps, for each entity, which files have come
and up to which day it has judged. An alert is raised when the wait ends without
a file, and closed when the file comes after all.

On a running stream a timer ends the wait, so no other file has to arrive. When a
delivery log is replayed, the times in the log take the clock's place. Events go
to a file sink, which with the stream's checkpoint has each one exactly once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.files import file_date
from ..schemas import ENTITIES
from .alerts import ARRIVAL_SCHEMA

WAIT_ENDS = timedelta(hours=23)
EVENTS = "due_date date, entity string, resolved_at timestamp"


def _following(due: date) -> date:
    return (due.replace(day=1) + timedelta(days=32)).replace(day=1)


def _end_of_wait(due: date) -> int:
    """Microseconds since 1970 at which the wait for the file of a day ends."""
    return int((datetime(due.year, due.month, due.day, tzinfo=UTC) + WAIT_ENDS).timestamp()) * 1_000_000


class Watch:
    """What an entity owes: the next day to judge, days whose file has come early, and open alerts."""

    def __init__(self, stored: str | None = None):
        known = json.loads(stored) if stored else {"next": None, "came": [], "open": []}
        self.next = known["next"] and date.fromisoformat(known["next"])
        self.came, self.open = set(known["came"]), set(known["open"])

    def stored(self) -> str:
        return json.dumps({"next": self.next and self.next.isoformat(), "came": sorted(self.came), "open": sorted(self.open)})

    def until(self, now: int) -> Iterator[tuple[date, None]]:
        """Alerts for all waits that have ended before ``now``."""
        while self.next and _end_of_wait(self.next) < now:
            day = self.next.isoformat()
            if day not in self.came:
                self.open.add(day)
                yield self.next, None
            self.came.discard(day)
            self.next = _following(self.next)

    def arrival(self, at: int, day: date | None) -> Iterator[tuple[date, int | None]]:
        """Alerts raised by the time of an arrival, and the one it closes; ``day`` is that of the entity's own file."""
        if self.next is None:
            today = (datetime(1970, 1, 1) + timedelta(microseconds=at)).date()
            self.next = today if today.day == 1 else _following(today)
        yield from self.until(at)
        if day is None or day.day != 1:
            return
        if day >= self.next:
            self.came.add(day.isoformat())
        elif day.isoformat() in self.open:
            self.open.remove(day.isoformat())
            yield day, at


def _judge(live: bool):
    def run(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watch, events = Watch(state.get[0] if state.exists else None), []
        # Arrivals of one batch, a few for each month.
        for at, day in sorted(((r.at, r.day) for batch in batches for r in batch.itertuples()), key=lambda r: r[0]):
            events += watch.arrival(at, date.fromisoformat(day) if isinstance(day, str) else None)
        if live:
            now = state.getCurrentProcessingTimeMs()
            events += watch.until(now * 1000)
            if watch.next:
                state.setTimeoutDuration(max(1, _end_of_wait(watch.next) // 1000 + 1 - now))
        state.update((watch.stored(),))
        yield pd.DataFrame({"due": [d.isoformat() for d, _ in events], "entity": key[0], "at": pd.array([at for _, at in events], "Int64")})

    return run


def missing_file_events(arrivals: DataFrame, live: bool = False) -> DataFrame:
    """A row with ``resolved_at`` NULL for each alert raised, and one with the file's arrival for each alert closed.

    Every arrival tells all entities the time, so a file of one ends the wait for the others.
    """
    own = F.col("entity") == F.col("owed")
    told = arrivals.withColumn("owed", F.explode(F.array(*map(F.lit, ENTITIES)))).select(
        "owed", F.unix_micros("arrived_at").alias("at"), F.when(own, file_date("file_name")).cast("string").alias("day")
    )
    timeout = GroupStateTimeout.ProcessingTimeTimeout if live else GroupStateTimeout.NoTimeout
    events = told.groupBy("owed").applyInPandasWithState(
        _judge(live), "due string, entity string, at long", "watch string", "append", timeout
    )
    return events.select(F.col("due").cast("date").alias("due_date"), "entity", F.timestamp_micros("at").alias("resolved_at"))


def start_missing_file_alerts(
    spark: SparkSession, landing_dir: str, alert_dir: str, checkpoint_dir: str, live: bool = False
) -> StreamingQuery:
    """Watches a delivery log; with ``live`` the stream keeps running, else it judges the log by its own times and stops."""
    events = missing_file_events(spark.readStream.schema(ARRIVAL_SCHEMA).parquet(landing_dir), live)
    writer = events.writeStream.format("parquet").option("path", alert_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(processingTime="1 minute") if live else writer.trigger(availableNow=True)).start()


def read_missing_file_alerts(spark: SparkSession, alert_dir: str) -> DataFrame:
    """One row for each alert; ``resolved_at`` is NULL while it is open."""
    return spark.read.schema(EVENTS).parquet(alert_dir).groupBy("due_date", "entity").agg(F.max("resolved_at").alias("resolved_at"))
