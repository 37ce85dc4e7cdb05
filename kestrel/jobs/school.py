"""School jobs bound to a table folder, with their default parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans.school import attendance as att
from kestrel.plans.school import archive, ledger, outcomes, reports, reviewers
from kestrel.plans.school import xp as xpmod
from kestrel.session import new_work_dir
from kestrel.sources.tables import load_table

ANALYSIS_DAY = dt.date(2023, 12, 31)
AS_OF = dt.date(2024, 1, 1)
LEDGER_CUTOFF = dt.date(2023, 1, 1)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


# --- outcomes, points and recommendations -------------------------------------------

def check_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.check_outcomes(_t(spark, tables_dir, "checks"), _t(spark, tables_dir, "reviews"))


def derive_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.derive_ledger(_t(spark, tables_dir, "checks"), _t(spark, tables_dir, "reviews"))


def derive_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.derive_recommendations(_t(spark, tables_dir, "checks"),
                                         _t(spark, tables_dir, "reviews"))


def net_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.net_transfers(ledger.derive_ledger(
        _t(spark, tables_dir, "checks"), _t(spark, tables_dir, "reviews"), with_id=True))


def points_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.points_balance(_t(spark, tables_dir, "peers"), derive_ledger(spark, tables_dir))


def points_balance_from_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.points_balance_from_net(_t(spark, tables_dir, "peers"),
                                          net_transfers(spark, tables_dir))


def recommend_reviewer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.recommend_reviewer(_t(spark, tables_dir, "peers"),
                                     derive_recommendations(spark, tables_dir))


def most_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.most_friends(_t(spark, tables_dir, "peers"), n=10)


def apply_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ledger of checks before 2023, updated with the later Start events.

    Both the stored and the updated ledger are written as snapshots in a fresh
    folder; the old snapshot is left intact and the new one is returned.
    """
    checks, reviews = _t(spark, tables_dir, "checks"), _t(spark, tables_dir, "reviews")
    stored, batch = ledger.split_ledger_batch(checks, reviews, LEDGER_CUTOFF)
    root = new_work_dir(spark, "apply_points")
    stored.write.parquet(f"{root}/ledger/v1")
    updated = ledger.apply_points(spark.read.parquet(f"{root}/ledger/v1"), batch, checks)
    updated.write.parquet(f"{root}/ledger/v2")
    return spark.read.parquet(f"{root}/ledger/v2")


# --- XP ------------------------------------------------------------------------------

def passed_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xpmod.passed_checks(*(_t(spark, tables_dir, n) for n in ("checks", "reviews", "xp")))


def total_xp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xpmod.total_xp(_t(spark, tables_dir, "checks"), _t(spark, tables_dir, "xp"))


def top_xp_peer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xpmod.top_xp_peer(_t(spark, tables_dir, "checks"), _t(spark, tables_dir, "xp"))


def award_xp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xpmod.award_xp(*(_t(spark, tables_dir, n) for n in ("checks", "reviews", "tasks", "xp")))


def gate_xp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide every claim, write accepted and rejected claims to their own
    tables, and return the decided claims."""
    decided = xpmod.gate_xp(*(_t(spark, tables_dir, n) for n in ("xp", "checks", "reviews", "tasks")))
    root = new_work_dir(spark, "gate_xp")
    path = f"{root}/decided"
    decided.write.parquet(path)
    stored = spark.read.parquet(path)
    xpmod.write_gated(stored, f"{root}/xp_accepted", f"{root}/xp_rejected")
    return stored


# --- reports -------------------------------------------------------------------------

def top_task_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_task_per_day(_t(spark, tables_dir, "checks"))


def block_completers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.block_completers(_t(spark, tables_dir, "checks"), _t(spark, tables_dir, "tasks"),
                                    _t(spark, tables_dir, "xp"), pattern="ALGO")


def block_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.block_participation(_t(spark, tables_dir, "peers"),
                                       _t(spark, tables_dir, "checks"), "ALGO", "NET")


def birthday_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.birthday_outcomes(*(_t(spark, tables_dir, n)
                                       for n in ("peers", "checks", "reviews")), unit="check")


def birthday_outcomes_by_peer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.birthday_outcomes(*(_t(spark, tables_dir, n)
                                       for n in ("peers", "checks", "reviews")), unit="peer")


def did_two_not_third(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.did_two_not_third(_t(spark, tables_dir, "checks"),
                                     "CORE3_Pointers", "ALGO1_Sorting", "CORE4_Files")


def passed_two_not_third(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.passed_two_not_third(_t(spark, tables_dir, "checks"),
                                        _t(spark, tables_dir, "reviews"),
                                        "CORE3_Pointers", "ALGO1_Sorting", "CORE4_Files")


def task_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.task_depth(_t(spark, tables_dir, "tasks"))


def task_prerequisites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.task_prerequisites(_t(spark, tables_dir, "tasks"))


def lucky_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lucky_days(_t(spark, tables_dir, "checks"), _t(spark, tables_dir, "reviews"), n=1)


def check_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.check_success_rate(_t(spark, tables_dir, "checks"),
                                      _t(spark, tables_dir, "reviews"))


def last_review_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.last_review_duration(_t(spark, tables_dir, "checks"),
                                        _t(spark, tables_dir, "reviews"))


def most_tasks_done(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_tasks_done(_t(spark, tables_dir, "checks"), _t(spark, tables_dir, "reviews"))


def peer_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peer_progress(*(_t(spark, tables_dir, n)
                                   for n in ("peers", "checks", "reviews", "xp")))


# --- attendance ----------------------------------------------------------------------

def daily_on_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.daily_on_site(_t(spark, tables_dir, "attendance"))


def stayed_all_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.stayed_all_day(_t(spark, tables_dir, "attendance"), dt.date(2021, 11, 28))


def early_arrivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.early_arrivers(_t(spark, tables_dir, "attendance"), before_s=75600, n=2)


def frequent_leavers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.frequent_leavers(_t(spark, tables_dir, "attendance"), AS_OF, days=550, m=1)


def early_entry_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.early_entry_share(_t(spark, tables_dir, "peers"), _t(spark, tables_dir, "attendance"))


def longest_on_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.longest_on_site(_t(spark, tables_dir, "attendance"), ANALYSIS_DAY)


def last_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.last_arrival(_t(spark, tables_dir, "attendance"), ANALYSIS_DAY)


def long_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.long_breaks(_t(spark, tables_dir, "attendance"), AS_OF, minutes=60)


def approx_daily_campus_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.approx_daily_campus_peers(_t(spark, tables_dir, "attendance"))


def campus_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.campus_peak(_t(spark, tables_dir, "attendance"))


def task_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.task_funnel(*(_t(spark, tables_dir, n) for n in ("tasks", "checks", "reviews")))


def ledger_snapshot_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """All versions of the points ledger, one for each month of checks, stored under ``out``.

    ``ledger.ledger_as_of`` reads any version back from the stored table.
    """
    path = f"{out or new_work_dir(spark, 'ledger_history')}/history"
    added = ledger.monthly_points(_t(spark, tables_dir, "checks"), _t(spark, tables_dir, "reviews"))
    ledger.ledger_history(added).write.parquet(path)
    return spark.read.parquet(path)


def overturned_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewers.overturned_reviews(_t(spark, tables_dir, "checks"), _t(spark, tables_dir, "reviews"))


def school_archive_load(spark: SparkSession, tables_dir: str, out: str | None = None,
                        first_day: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Take the checks before ``first_day`` into tables that hold the later ones; returns their ids, old and new.

    The enlarged tables are published together under ``out``.
    """
    stored, old = archive.split_by_date({name: _t(spark, tables_dir, name) for name in archive.KEYS}, first_day)
    return archive.load_archive(spark, out or new_work_dir(spark, "school_archive"), stored, old)[1]
