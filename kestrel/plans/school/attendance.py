"""Campus attendance from the gate log.

Gate events are rows with state 1 (entry) or 2 (exit) and a time.  Within a
(peer, day) events are ordered by time, then id; a visit is an entry
immediately followed by an exit.  Repeated rows share their id and are
copies; in ordered computations they sit next to each other and are skipped
there, so no separate de-duplication shuffle is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numbers import pct_half_up
from kestrel.operators.distinct import approx_distinct_counts

ENTRY, EXIT = 1, 2
NOON_S = 12 * 3600


def gate_events(attendance: DataFrame) -> DataFrame:
    """Entry and exit rows with a time (repeats not yet removed)."""
    return attendance.where(F.col("state").isin(ENTRY, EXIT) & F.col("time_s").isNotNull()) \
                     .select("id", "peer", "day", "time_s", "state")


def distinct_events(attendance: DataFrame) -> DataFrame:
    """Gate events with repeated ids counted once."""
    return gate_events(attendance).dropDuplicates(["id"])


def ordered_events(attendance: DataFrame) -> DataFrame:
    """Gate events of each (peer, day) in order, with the next event's state and time.

    Copies of a row are adjacent in the (time_s, id) order; all but the first
    are dropped before the next event is looked up.
    """
    w = Window.partitionBy("peer", "day").orderBy("time_s", "id")
    events = (gate_events(attendance)
              .withColumn("_prev_id", F.lag("id").over(w))
              .where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("id")))
              .drop("_prev_id"))
    return (events.withColumn("next_state", F.lead("state").over(w))
                  .withColumn("next_time_s", F.lead("time_s").over(w)))


def daily_on_site(attendance: DataFrame) -> DataFrame:
    """(peer, day, seconds, visits, unclosed) for every (peer, day) with events."""
    visit = (F.col("state") == ENTRY) & (F.col("next_state") == EXIT)
    unclosed = (F.col("state") == ENTRY) & (F.col("next_state").isNull()
                                            | (F.col("next_state") != EXIT))
    # the window and this aggregate share the (peer, day) partitioning
    return ordered_events(attendance).groupBy("peer", "day").agg(
        F.coalesce(F.sum(F.when(visit, F.col("next_time_s") - F.col("time_s"))),
                   F.lit(0)).cast("long").alias("seconds"),
        F.count_if(visit).cast("long").alias("visits"),
        F.count_if(unclosed).cast("long").alias("unclosed"))


def stayed_all_day(attendance: DataFrame, day: dt.date) -> DataFrame:
    """Peers with exactly one entry and at least one exit on ``day``."""
    events = distinct_events(attendance.where(F.col("day") == F.lit(day)))
    return (events.groupBy("peer").agg(
                F.count_if(F.col("state") == ENTRY).alias("_in"),
                F.count_if(F.col("state") == EXIT).alias("_out"))
            .where((F.col("_in") == 1) & (F.col("_out") >= 1)).select("peer"))


def early_arrivers(attendance: DataFrame, before_s: int = 75600, n: int = 2) -> DataFrame:
    """(peer, entries): peers with at least n entries strictly before ``before_s``."""
    events = distinct_events(attendance.where((F.col("state") == ENTRY)
                                              & (F.col("time_s") < before_s)))
    return (events.groupBy("peer").agg(F.count(F.lit(1)).alias("entries"))
                  .where(F.col("entries") >= n))


def frequent_leavers(attendance: DataFrame, as_of: dt.date, days: int = 550,
                     m: int = 1) -> DataFrame:
    """(peer, exits): peers with more than m exits in [as_of - days, as_of]."""
    start = as_of - dt.timedelta(days=days)
    events = distinct_events(attendance.where(
        (F.col("state") == EXIT) & F.col("day").between(F.lit(start), F.lit(as_of))))
    return (events.groupBy("peer").agg(F.count(F.lit(1)).alias("exits"))
                  .where(F.col("exits") > m))


def early_entry_share(peers: DataFrame, attendance: DataFrame) -> DataFrame:
    """(month, entries, early_pct): entries before noon per birth month, in percent."""
    entries = distinct_events(attendance.where(F.col("state") == ENTRY)).join(
        peers.select("peer", F.month("birthday").alias("_m"),
                     F.date_format("birthday", "MMMM").alias("month")), "peer")
    agg = entries.groupBy("month").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("time_s") < NOON_S).alias("_early"))
    return agg.select("month", "entries",
                      pct_half_up(F.col("_early"), F.col("entries")).alias("early_pct"))


def longest_on_site(attendance: DataFrame, day: dt.date) -> DataFrame:
    """(peer, seconds): the peer with the most time on campus that day."""
    return (daily_on_site(attendance.where(F.col("day") == F.lit(day)))
            .orderBy(F.col("seconds").desc(), F.col("peer").asc()).limit(1)
            .select("peer", "seconds"))


def last_arrival(attendance: DataFrame, day: dt.date) -> DataFrame:
    """(peer, first_entry_s): the peer whose first entry that day is the latest."""
    firsts = (gate_events(attendance.where(F.col("day") == F.lit(day)))
              .where(F.col("state") == ENTRY)
              .groupBy("peer").agg(F.min("time_s").alias("first_entry_s")))
    return firsts.orderBy(F.col("first_entry_s").desc(), F.col("peer").asc()).limit(1)


def long_breaks(attendance: DataFrame, as_of: dt.date, minutes: int = 60) -> DataFrame:
    """(peer, longest_break_s): peers out for longer than ``minutes`` between an
    exit and the next entry on the day before ``as_of``."""
    day = as_of - dt.timedelta(days=1)
    ev = ordered_events(attendance.where(F.col("day") == F.lit(day)))
    breaks = ev.where((F.col("state") == EXIT) & (F.col("next_state") == ENTRY)).select(
        "peer", (F.col("next_time_s") - F.col("time_s")).alias("_len"))
    return (breaks.groupBy("peer").agg(F.max("_len").cast("int").alias("longest_break_s"))
                  .where(F.col("longest_break_s") > minutes * 60))


def approx_daily_campus_peers(attendance: DataFrame) -> DataFrame:
    """(day, peers): approximate distinct peers entering per day.

    Mergeable sketches per day; repeats cannot change
    a distinct count, so rows are not de-duplicated.
    """
    entries = gate_events(attendance).where(F.col("state") == ENTRY)
    return approx_distinct_counts(entries, ["day"], {"peers": "peer"})


def campus_peak(attendance: DataFrame) -> DataFrame:
    """(day, peak, at_s): the most peers on campus at once, and the first second of the day with as many.

    A peer is there from the second of an entry up to that of the exit that
    follows it; entries without one don't count.  Entries and exits are summed
    per second before they are put in order, so a day has at most 86,400 rows.
    """
    visits = ordered_events(attendance).where(
        (F.col("state") == ENTRY) & (F.col("next_state") == EXIT) & (F.col("next_time_s") > F.col("time_s")))
    moves = visits.select("day", F.explode(F.array(
        F.struct(F.col("time_s").alias("at_s"), F.lit(1).alias("n")),
        F.struct(F.col("next_time_s").alias("at_s"), F.lit(-1).alias("n")))).alias("m"))
    per_second = moves.groupBy("day", "m.at_s").agg(F.sum("m.n").alias("n"))
    there = per_second.select("day", "at_s", F.sum("n").over(Window.partitionBy("day").orderBy("at_s")).alias("there"))
    return there.groupBy("day").agg(F.max(F.struct("there", (-F.col("at_s")).alias("before"))).alias("top")).select(
        "day", F.col("top.there").cast("long").alias("peak"), (-F.col("top.before")).cast("int").alias("at_s"))
