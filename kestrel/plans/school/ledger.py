"""Review points and recommendations.

Every human review moves one point from the reviewee to the reviewer.  The
ledger holds one row per (reviewer, reviewee) pair.  Balances and netted
views are aggregates over that ledger; pair directions are normalised to
(least, greatest) so that netting is an aggregation rather than a self-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _peer_reviews(checks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Human-review events with a reviewer and a known check, with the reviewee."""
    return (reviews.where((F.col("stage") == "peer") & F.col("reviewer").isNotNull()
                          & F.col("check_id").isNotNull())
                   .join(checks.select("check_id", F.col("peer").alias("reviewee"),
                                       "check_date"), "check_id"))


def derive_ledger(checks: DataFrame, reviews: DataFrame, with_id: bool = False) -> DataFrame:
    """(reviewer, reviewee, points): one point per distinct check reviewed.

    With ``with_id`` the pair's id is added: the least check_id among its checks.
    """
    pairs = (_peer_reviews(checks, reviews)
             .select("reviewer", "reviewee", "check_id").distinct()
             .groupBy("reviewer", "reviewee")
             .agg(F.count(F.lit(1)).alias("points"), F.min("check_id").alias("id")))
    cols = ["reviewer", "reviewee", "points"] + (["id"] if with_id else [])
    return pairs.select(*cols)


def derive_recommendations(checks: DataFrame, reviews: DataFrame) -> DataFrame:
    """(review_id, peer, recommended): each human Success makes the reviewee
    recommend the reviewer; repeated review rows are copies and count once."""
    return (_peer_reviews(checks, reviews.where(F.col("state") == "Success"))
            .select(F.col("id").alias("review_id"), F.col("reviewee").alias("peer"),
                    F.col("reviewer").alias("recommended"))
            .distinct())


def net_transfers(ledger_with_id: DataFrame) -> DataFrame:
    """Transfers netted against the reverse direction.

    For a pair present both ways only the direction with the smaller id is
    kept, with its points minus the reverse points; one-way pairs pass
    through; self pairs are dropped.  Rows are grouped by the unordered pair,
    so each pair meets its reverse in one partial aggregation.
    """
    lo = F.least("reviewer", "reviewee")
    hi = F.greatest("reviewer", "reviewee")
    grouped = (ledger_with_id.where(F.col("reviewer") != F.col("reviewee"))
               .groupBy(lo.alias("_lo"), hi.alias("_hi"))
               .agg(F.min(F.struct("id", "reviewer", "reviewee", "points")).alias("first"),
                    F.sum("points").alias("_total"),
                    F.count(F.lit(1)).alias("_n")))
    return grouped.select(
        F.col("first.reviewer").alias("peer1"), F.col("first.reviewee").alias("peer2"),
        F.when(F.col("_n") == 1, F.col("first.points"))
         .otherwise(F.col("first.points") * 2 - F.col("_total")).cast("long").alias("points"))


def _balance(peers: DataFrame, pairs: DataFrame, giver: str, taker: str) -> DataFrame:
    signed = pairs.select(
        F.explode(F.array(F.struct(F.col(giver).alias("peer"), F.col("points").alias("p")),
                          F.struct(F.col(taker).alias("peer"), (-F.col("points")).alias("p"))))
        .alias("e")).select("e.peer", "e.p")
    sums = signed.groupBy("peer").agg(F.sum("p").alias("_sum"))
    return (peers.select("peer").join(sums, "peer", "left")
                 .select("peer", F.coalesce("_sum", F.lit(0)).cast("long").alias("points_change")))


def points_balance(peers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Points earned as reviewer minus points spent as reviewee, for every peer."""
    return _balance(peers, ledger, "reviewer", "reviewee")


def points_balance_from_net(peers: DataFrame, net: DataFrame) -> DataFrame:
    """The same balance from the netted ledger: peer1 gains, peer2 loses."""
    return _balance(peers, net, "peer1", "peer2")


def apply_points(ledger: DataFrame, new_reviews: DataFrame, checks: DataFrame,
                 insert_missing: bool = True) -> DataFrame:
    """Add one point per newly started human review to its (reviewer, reviewee) pair.

    ``new_reviews`` are review events; only distinct ids with stage 'peer',
    state 'Start', a reviewer and a known check count.  Pairs not yet in the
    ledger are inserted unless ``insert_missing`` is false.
    """
    batch = (_peer_reviews(checks, new_reviews.where(F.col("state") == "Start"))
             .select("id", "reviewer", "reviewee").distinct()
             .groupBy("reviewer", "reviewee").agg(F.count(F.lit(1)).alias("_add")))
    how = "full_outer" if insert_missing else "left"
    return (ledger.select("reviewer", "reviewee", "points")
                  .join(batch, ["reviewer", "reviewee"], how)
                  .select("reviewer", "reviewee",
                          (F.coalesce("points", F.lit(0)) + F.coalesce("_add", F.lit(0)))
                          .cast("long").alias("points")))


def split_ledger_batch(checks: DataFrame, reviews: DataFrame, cutoff: dt.date):
    """Stored ledger from checks dated before ``cutoff`` and the review events
    of later checks, as a (ledger, batch) pair for incremental updates."""
    early = checks.where(F.col("check_date") < F.lit(cutoff))
    late = checks.where(F.col("check_date") >= F.lit(cutoff))
    ledger = derive_ledger(early, reviews)
    batch = reviews.join(late.select("check_id"), "check_id", "left_semi")
    return ledger, batch


def friend_lists(peers: DataFrame) -> DataFrame:
    """(peer, friend): distinct entries of each peer's own list, without itself."""
    return (peers.select("peer", F.explode(F.array_distinct("friends")).alias("friend"))
                 .where(F.col("friend").isNotNull() & (F.col("friend") != F.col("peer"))))


def recommend_reviewer(peers: DataFrame, recommendations: DataFrame) -> DataFrame:
    """For each peer, the reviewer most recommended by the peer's friends.

    Votes are counted per (friend, recommended) before the two-hop join, so
    the join moves one row per distinct recommendation rather than per vote.
    Ties go to the smallest login; if the winner is the peer itself, or no
    friend voted, the result is null.
    """
    votes = recommendations.groupBy(F.col("peer").alias("friend"), "recommended").agg(
        F.count(F.lit(1)).alias("_votes"))
    tally = (friend_lists(peers).join(votes, "friend")
             .groupBy("peer", "recommended").agg(F.sum("_votes").alias("_votes")))
    w = Window.partitionBy("peer").orderBy(F.col("_votes").desc(), F.col("recommended").asc())
    top = (tally.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                .select("peer", F.when(F.col("recommended") != F.col("peer"),
                                       F.col("recommended")).alias("recommended")))
    return peers.select("peer").join(top, "peer", "left")


def friend_counts(peers: DataFrame) -> DataFrame:
    """(peer, friends) for every peer: distinct friends named in either direction.

    Unknown logins in a peer's own list count for that peer.
    """
    own = friend_lists(peers)
    edges = own.unionByName(own.select(F.col("friend").alias("peer"),
                                       F.col("peer").alias("friend"))).distinct()
    counts = edges.groupBy("peer").agg(F.count(F.lit(1)).alias("_n"))
    return (peers.select("peer").join(counts, "peer", "left")
                 .select("peer", F.coalesce("_n", F.lit(0)).cast("long").alias("friends")))


def most_friends(peers: DataFrame, n: int = 10) -> DataFrame:
    """The n peers with the most distinct friends, ties to the smallest login."""
    return friend_counts(peers).orderBy(F.col("friends").desc(), F.col("peer").asc()).limit(n)


def monthly_points(checks: DataFrame, reviews: DataFrame) -> DataFrame:
    """(reviewer, reviewee, batch, added): points of started human reviews per month of the check."""
    return (_peer_reviews(checks, reviews.where(F.col("state") == "Start"))
            .select("id", "reviewer", "reviewee", F.trunc("check_date", "month").alias("batch")).distinct()
            .groupBy("reviewer", "reviewee", "batch").agg(F.count("*").alias("added")))


def ledger_history(added: DataFrame) -> DataFrame:
    """Every version of the points ledger, from the points that each batch adds to a pair.

    A row holds the pair's ``points`` from ``batch`` on until ``valid_until``, the
    next batch that adds to the pair (null: still valid).  A pair has at most one
    row per batch, so the windows stay small for the busiest reviewers too.
    """
    w = Window.partitionBy("reviewer", "reviewee").orderBy("batch")
    return added.select("reviewer", "reviewee", "batch", "added", F.sum("added").over(w).alias("points"),
                        F.lead("batch").over(w).alias("valid_until"))


def ledger_as_of(history: DataFrame, batch: dt.date) -> DataFrame:
    """(reviewer, reviewee, points): the ledger as it was published after ``batch``."""
    day = F.lit(batch)
    return history.where((F.col("batch") <= day) & (F.col("valid_until").isNull() | (F.col("valid_until") > day))) \
                  .select("reviewer", "reviewee", "points")


def add_ledger_batch(history: DataFrame, added: DataFrame, batch: dt.date) -> DataFrame:
    """``history`` with one later batch of (reviewer, reviewee, added).

    A batch that is not later than all others changes nothing, so one that is
    applied again is harmless.
    """
    if history.where(F.col("batch") >= F.lit(batch)).limit(1).count():
        return history
    pair = ["reviewer", "reviewee"]
    closed = history.join(added.select(*pair, F.lit(batch).alias("_next")), pair, "left") \
                    .withColumn("valid_until", F.coalesce("valid_until", "_next")).select(history.columns)
    new = added.join(history.where("valid_until is null").select(*pair, "points"), pair, "left").select(
        *pair, F.lit(batch).alias("batch"), "added", (F.coalesce("points", F.lit(0)) + F.col("added")).alias("points"),
        F.lit(None).cast("date").alias("valid_until"))
    return closed.unionByName(new)
