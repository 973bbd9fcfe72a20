"""Late events are told apart by publish order, however the topics are read."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from riskloom.streaming import late_events

DAY = 24 * late_events.HOUR_MICROS
EVENTS = ("txn_time timestamp_ntz, published_at timestamp, topic string, kafka_partition long, msg_offset long")


def test_lateness_equals_a_running_maximum(spark):
    """Made-up events, many of them published in the same hour or at the same time."""
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 1)
    events = []
    for offset in range(400):
        published = start + dt.timedelta(minutes=10 * rng.randrange(60))
        events.append((published - dt.timedelta(minutes=30 * rng.randrange(150)), published,
                       rng.choice("ab"), rng.randrange(3), offset))
    newest, late = None, set()
    for event in sorted(events, key=lambda e: e[1:]):
        if newest is not None and newest - event[0] > dt.timedelta(days=1):
            late.add(event[4])
        newest = event[0] if newest is None else max(newest, event[0])
    table = spark.createDataFrame(events, EVENTS)
    got = late_events.with_lateness(table, late_events.time_steps(table), DAY)
    assert got.count() == len(events)
    assert {r.msg_offset for r in got.where("is_late").collect()} == late
    assert 0 < len(late) < len(events)


def test_no_event_is_late_without_others(spark):
    one = spark.createDataFrame([(dt.datetime(2024, 3, 1), dt.datetime(2024, 5, 1), "a", 0, 0)], EVENTS)
    none = one.limit(0)
    assert not late_events.with_lateness(one, late_events.time_steps(one), DAY).first().is_late
    assert not late_events.with_lateness(one, late_events.time_steps(none), DAY).first().is_late
    assert late_events.with_lateness(none, late_events.time_steps(one), DAY).isEmpty()
