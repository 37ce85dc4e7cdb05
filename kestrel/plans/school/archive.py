"""Taking an archive of checks, reviews and XP into the running school tables.

The archive's ids mean something only within the archive, so its rows get the
next ids of the running tables and references follow them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import versions
from kestrel.operators.materialize import materialize
from kestrel.operators.ranking import next_ids

#: The key of each table.
KEYS = {"checks": "check_id", "reviews": "id", "xp": "id"}


def split_by_date(tables: dict[str, DataFrame], first_day: dt.date) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The tables with checks from ``first_day`` on, and those with the earlier checks.

    Reviews and XP go with their check; those of no known check are in neither.
    Checks without a date count as recent.
    """
    early = F.coalesce(F.col("check_date") < F.lit(first_day), F.lit(False))
    parts = []
    for chosen in (~early, early):
        checks = tables["checks"].where(chosen)
        parts.append({"checks": checks, **{name: tables[name].join(checks.select("check_id"), "check_id", "left_semi")
                                           .select(tables[name].columns) for name in ("reviews", "xp")}})
    return parts[0], parts[1]


def load_archive(spark: SparkSession, root: str, stored: dict[str, DataFrame],
                 archive: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Publish the stored tables enlarged by the archive, all three together.

    Returns them as published, and (table_name, old_id, new_id, check_id) for each
    archived id, with the new id of the check that it belongs to.  New ids continue
    the stored ones in the order of the old ones.  Rows that repeat an id are taken
    in with the same new id.  Archived rows that have no id, or whose check isn't
    in the archive, are left out.
    """
    def new_ids(rows: DataFrame, name: str) -> DataFrame:
        old = rows.select(F.col(KEYS[name]).alias("old_id")).where("old_id is not null").distinct()
        last = stored[name].select(F.col(KEYS[name]).alias("new_id"))
        return materialize(next_ids(old, last, [F.col("old_id").asc()], "new_id"), f"{name}_ids")

    check_ids = new_ids(archive["checks"], "checks")
    parents = check_ids.select(F.col("old_id").alias("old_check"), F.col("new_id").alias("new_check"))
    enlarged, loaded = {}, []
    for name, key in KEYS.items():
        rows = archive[name].join(parents, F.col("check_id") == F.col("old_check"))
        ids = check_ids if name == "checks" else new_ids(rows, name)
        rows = (rows.join(ids, F.col(key) == F.col("old_id"))
                    .withColumn("check_id", F.col("new_check")).withColumn(key, F.col("new_id")))
        enlarged[name] = stored[name].unionByName(rows.select(stored[name].columns))
        loaded.append(rows.groupBy(F.lit(name).alias("table_name"), "old_id", "new_id").agg(F.min("new_check").alias("check_id")))
    return versions.publish(spark, root, enlarged), reduce(DataFrame.unionByName, loaded)
