"""Live tables equal a brute-force reading of all rows, whatever the order, batches and stops."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from studiolake.sources.operational import Sources
from studiolake.sources.store import TableStore
from studiolake.streaming import live_tables
from studiolake.streaming.feed import Feed
from tests import datasets
from tests.comparing import assert_same_rows
from tests.datasets import at, day, rows

TABLES = datasets.make_dirty_dataset()
SESSIONS = {row["schedule_id"]: row for row in TABLES["schedules"]}
BOOKINGS = {row["booking_id"]: row for row in TABLES["bookings"]}
CANCELLED = {
    (row["booking_id"], row["cancelled_at"])
    for row in TABLES["cancellations"]
    if row["booking_id"] in BOOKINGS and row["cancelled_at"]
}


def booking_status():
    came = {
        row["booking_id"] for row in TABLES["attendance"] if row["status"] == "attended"
    }
    for key, booking in BOOKINGS.items():
        cancelled = min(
            (time for other, time in CANCELLED if other == key), default=None
        )
        status = "cancelled" if cancelled else "attended" if key in came else "no_show"
        yield key, booking["member_id"], booking["schedule_id"], status, cancelled


def daily_bookings():
    types = {row["class_id"]: row["class_type"] for row in TABLES["classes"]}
    counts = Counter(
        (
            row["booked_at"].date(),
            types.get(SESSIONS.get(row["schedule_id"], {}).get("class_id")),
        )
        for row in BOOKINGS.values()
        if row["booked_at"]
    )
    return [(*key, count) for key, count in counts.items()]


def session_fill():
    visits = defaultdict(list)
    for row in TABLES["check_ins"]:
        if row["attendance_status"] == "attended" and row["schedule_id"] in SESSIONS:
            visits[row["schedule_id"]].append(row["check_in_time"])
    for key, times in visits.items():
        seats = SESSIONS[key]["capacity"]
        heads = len(times)
        fill = min(heads / seats, 1.0) if seats and seats > 0 else 0.0
        last = max(filter(None, times), default=None)
        yield key, seats, heads, last, fill, seats is not None and heads > seats


def late_cancellations():
    for key, time in CANCELLED:
        booking = BOOKINGS[key]
        start = SESSIONS.get(booking["schedule_id"], {}).get("scheduled_at")
        if start and time > start - timedelta(hours=24):
            yield key, time, booking["member_id"], booking[
                "schedule_id"
            ], start, time >= start


def activity_spells():
    spells = []
    dated = [
        row
        for row in BOOKINGS.values()
        if row["member_id"] is not None and row["booked_at"]
    ]
    for member, date in sorted(
        (row["member_id"], row["booked_at"].date()) for row in dated
    ):
        if spells and spells[-1][0] == member and (date - spells[-1][2]).days < 60:
            spells[-1] = (member, spells[-1][1], date, spells[-1][3] + 1)
        else:
            spells.append((member, date, date, 1))
    return spells


class CrashingStore(TableStore):
    """Fails right after storing the second batch, before the stream has noted it as done."""

    fatal_table: str

    def _publish(self, table, manifest, batch):
        super()._publish(table, manifest, batch)
        if batch.number == 1 and table == self.fatal_table:
            raise ConnectionError


EXPECTATIONS = [
    booking_status,
    daily_bookings,
    session_fill,
    late_cancellations,
    activity_spells,
]


@pytest.mark.parametrize(
    ("expected", "fatal_table"),
    [
        *[(each, each.__name__) for each in EXPECTATIONS],
        (booking_status, "booking_status_waiting"),
    ],
)
def test_a_live_table_survives_a_crash_and_late_rows(
    spark, awkward, store, tmp_path, expected, fatal_table
):
    table = expected.__name__
    feed = Feed(tmp_path / "feed", files_per_batch=1)
    lookups = Sources.from_files(spark, awkward)

    def deliver(part: int) -> None:
        for stream in ("bookings", "cancellations", "attendance", "check_ins"):
            file = feed.folder / stream / f"{part}.parquet"
            datasets.write_table(file, stream, TABLES[stream][part::3])
            # Each delivery is dated a month before the last, like files restored from a backup.
            dated = file.stat().st_mtime - part * 30 * 86_400
            os.utime(file, (dated, dated))

    deliver(0)
    deliver(1)
    crashing = CrashingStore(spark, store.root.path)
    crashing.fatal_table = fatal_table
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        live_tables.start_live_table_stream(
            table, feed, crashing, lookups
        ).awaitTermination()
    deliver(2)
    live_tables.start_live_table_stream(table, feed, store, lookups).awaitTermination()
    assert store.version(table) == 3
    assert_same_rows(store.read(table), expected())


def test_a_table_without_its_progress_is_not_resumed(spark, store, tmp_path):
    datasets.write_table(tmp_path / "bookings" / "none.parquet", "bookings", [])
    store.replace(live_tables.ACTIVITY_SPELLS, spark.range(1))
    with pytest.raises(ValueError, match="cannot resume"):
        live_tables.start_activity_spells_stream(Feed(tmp_path), store)


def test_a_late_booking_unites_two_spells_in_a_running_stream(store, tmp_path):
    feed = Feed(tmp_path / "feed", interval="100 milliseconds")

    def deliver(*dates: str) -> None:
        bookings = rows("member_id booked_at", *[(1, at(date)) for date in dates])
        draft = feed.folder / "bookings" / ".draft"
        datasets.write_table(draft, "bookings", bookings)
        draft.rename(draft.with_name(f"{dates[0]}.parquet"))

    deliver("2024-03-03", "2024-05-02")
    query = live_tables.start_activity_spells_stream(feed, store)
    try:
        query.processAllAvailable()
        assert live_tables.read_activity_spells(store).filter("lapsed").count() == 2
        deliver("2024-04-01", "2024-05-03")
        query.processAllAvailable()
    finally:
        query.stop()
    united = (1, day("2024-03-03"), day("2024-05-03"), 4, False)
    assert_same_rows(live_tables.read_activity_spells(store), [united])
