"""Alerts for CRM opportunities whose status has not changed for too long.

Spark keeps the known status changes of every opportunity as state, since they
may arrive late and in any order. Opportunities share a fixed number of buckets, and
a bucket's opportunities are worked out together as columns. That happens whenever
changes arrive, and also when a timer set for the next possible alert runs out. If an
opportunity's stalls differ from those reported last, its whole new list is appended to
the alert table under the next version number, so a late change can correct or
withdraw an alert. The newest version of an opportunity holds its valid alerts.

State and alert files commit together with each batch: after a stop, a batch
that runs again replaces its own files, and no alert is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salescope import config
from salescope.functions.expressions import status_priority
from salescope.period import ts_lit
from salescope.session import ship_package
from salescope.sources.schemas import STATUS_CHANGES

PATIENCE = timedelta(days=120)
DEFAULT_BUCKETS = 2048
STATUS_OF = {priority: status for status, priority, _ in config.STATUSES}
OPEN = [priority for _, priority, stage in config.STATUSES if stage == "open"]
EPOCH = datetime(1970, 1, 1)
REPORTED = "opportunity_id long, version int, status string, entered long, moved long"
ALERTS = (
    "opportunity_id long, version int, status string, entered_at timestamp_ntz, alert_at timestamp_ntz, "
    "moved_at timestamp_ntz"
)
# A bucket's state. Times are in microseconds; ``moved`` is NEVER for a stall that lasts, ``priority`` is NONE in a
# row that withdraws all earlier alerts.
STEPS = {"opportunity_id": "int64", "entered": "int64", "priority": "int16"}
STALLS = STEPS | {"moved": "int64"}
VERSIONS = STALLS | {"version": "int32"}
NEVER = np.iinfo("int64").max
NONE = -1


def micros(time: timedelta) -> int:
    return time // timedelta(microseconds=1)


def pack(rows: pd.DataFrame, types: dict[str, str]) -> bytes:
    return rows[[*types]].to_records(index=False, column_dtypes=types).tobytes()


def unpack(packed: bytes, types: dict[str, str]) -> pd.DataFrame:
    return pd.DataFrame(np.frombuffer(packed, [*types.items()]))


def in_order(steps: pd.DataFrame) -> pd.DataFrame:
    """Every step once, by opportunity, time entered and priority."""
    steps = steps.iloc[np.lexsort((steps["priority"], steps["entered"], steps["opportunity_id"]))]
    return steps[(steps != steps.shift()).any(axis=1)]


def stalls_at(steps: pd.DataFrame, now: int, patience: int) -> tuple[pd.DataFrame, int | None]:
    """Stalls as known at ``now``, and when they can next change by the passing of time; ``steps`` are in order."""
    reached = steps[steps["entered"] <= now]
    stays = reached[(reached[["opportunity_id", "priority"]] != reached[["opportunity_id", "priority"]].shift()).any(axis=1)]
    last = stays["opportunity_id"] != stays["opportunity_id"].shift(-1)
    stays = stays.assign(moved=stays["entered"].shift(-1, fill_value=NEVER).mask(last, NEVER))
    stays = stays[stays["priority"].isin(OPEN)]
    stalled = stays["moved"].clip(upper=now) - stays["entered"] > patience
    waiting = stays["entered"][~stalled & (stays["moved"] == NEVER)] + patience + 1
    due = pd.concat([waiting, steps["entered"][steps["entered"] > now]])
    return stays[stalled], None if due.empty else int(due.min())


def next_versions(reported: pd.DataFrame, stalls: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The newest versions of all alerts, and those of them that are new, as ``stalls`` differ from the ones reported."""
    valid = reported.loc[reported["priority"] != NONE, [*STALLS]]
    changed = pd.concat([valid, stalls[[*STALLS]]]).drop_duplicates(keep=False)["opportunity_id"].unique()
    new = stalls[stalls["opportunity_id"].isin(changed)]
    gone = np.setdiff1d(changed, new["opportunity_id"])
    withdrawn = pd.DataFrame({"opportunity_id": gone, "entered": NEVER, "priority": NONE, "moved": NEVER})
    new = pd.concat([new, withdrawn]).astype(STALLS)
    before = reported.drop_duplicates("opportunity_id").set_index("opportunity_id")["version"]
    new["version"] = before.reindex(new["opportunity_id"], fill_value=0).to_numpy() + 1
    return pd.concat([reported[~reported["opportunity_id"].isin(changed)], new]), new


def reporter(as_of: datetime | None, patience: timedelta) -> Callable[..., Iterator[pd.DataFrame]]:
    """The state function: adds a bucket's new changes and returns the stalls of opportunities that have others than before."""
    fixed = None if as_of is None else micros(as_of - EPOCH)

    def report(key: tuple, changes: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, reported = state.get if state.exists else (b"", b"")
        steps = in_order(pd.concat([unpack(known, STEPS), *(part[[*STEPS]].astype(STEPS) for part in changes)]))
        now = state.getCurrentProcessingTimeMs() * 1000 if fixed is None else fixed
        stalls, due = stalls_at(steps, now, micros(patience))
        versions, new = next_versions(unpack(reported, VERSIONS), stalls)
        state.update((pack(steps, STEPS), pack(versions, VERSIONS)))
        if fixed is None and due is not None:
            state.setTimeoutDuration((due - now) // 1000 + 1)
        if len(new):
            time = lambda c: new[c].astype("Int64").mask(new[c] == NEVER)
            yield pd.DataFrame(
                {
                    "opportunity_id": new["opportunity_id"],
                    "version": new["version"],
                    "status": new["priority"].map(STATUS_OF).astype(object),
                    "entered": time("entered"),
                    "moved": time("moved"),
                }
            )

    return report


def stalled_projects(
    changes: DataFrame, as_of: datetime | None = None, patience: timedelta = PATIENCE, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Versions of every opportunity's alerts, from a stream of status changes.

    Changes into unknown statuses and changes without an opportunity or a time
    are left out; repeated ones count once. At equal times the lower priority comes first.
    """
    epoch = ts_lit(EPOCH)
    steps = changes.where(F.col("status").isin(list(STATUS_OF.values()))).select(
        "opportunity_id",
        F.timestamp_diff("MICROSECOND", epoch, F.col("entered_at")).alias("entered"),
        status_priority("status").alias("priority"),
        F.pmod(F.xxhash64("opportunity_id"), F.lit(buckets)).alias("bucket"),
    )
    timer = GroupStateTimeout.ProcessingTimeTimeout if as_of is None else GroupStateTimeout.NoTimeout
    reported = steps.dropna().groupBy("bucket").applyInPandasWithState(
        reporter(as_of, patience), REPORTED, "steps binary, reported binary", "append", timer
    )
    time = lambda c: F.timestamp_add("MICROSECOND", c, epoch)
    return reported.select(
        "opportunity_id",
        "version",
        "status",
        time(F.col("entered")).alias("entered_at"),
        time(F.col("entered") + micros(patience)).alias("alert_at"),
        time(F.col("moved")).alias("moved_at"),
    )


def start_stalled_projects(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    as_of: datetime | None = None,
    patience: timedelta = PATIENCE,
    files_per_batch: int | None = None,
    interval: str = "1 minute",
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start the stream from the status change files in ``source`` into the alert table ``target``.

    Without ``as_of`` it runs until stopped and reports each stall when its time
    has come, by the clock in UTC. With ``as_of`` it judges everything delivered so far as
    of that time and ends. A checkpoint serves one of the two, one ``as_of`` and one number of ``buckets``.
    """
    ship_package(spark)
    reader = spark.readStream.schema(STATUS_CHANGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    alerts = stalled_projects(reader.parquet(source), as_of, patience, buckets)
    writer = alerts.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if as_of is None else writer.trigger(availableNow=True)).start()


def read_stalled_projects(spark: SparkSession, target: str) -> DataFrame:
    """The valid alerts: one row for each time that an opportunity stayed too long in an open status."""
    newest = F.max("version").over(Window.partitionBy("opportunity_id"))
    alerts = spark.read.schema(ALERTS).parquet(target).withColumn("newest", newest)
    return alerts.where("version = newest AND status IS NOT NULL").drop("version", "newest")
