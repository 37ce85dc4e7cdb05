"""Comma-separated export and import of the school tables.

Export writes one folder per table with a header line, ids included.  Values
holding a comma, quote or line break are quoted with doubled quotes; null is
an empty field; dates are yyyy-MM-dd.  ``peers`` is written without its
friend lists, which go to a ``friends`` folder of (peer, friend) rows.

Import reads each folder with the declared schema, binding columns by
position.  A file written without its id column is accepted too: ids are
then numbered from 1 in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.ranking import global_row_number
from kestrel.session import path_exists
from kestrel.sources.tables import SCHOOL_SCHEMAS

_COMMON = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
           "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false"}
# null is an empty field, the empty string a quoted empty field
WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""'}
# the parser substitutes this marker for an unquoted empty field, so it can
# tell null from a quoted empty string
READ_OPTIONS = {**_COMMON, "multiLine": "true", "nullValue": "\u0000null\u0000",
                "emptyValue": ""}
EXPORT_TABLES = ("peers", "friends", "tasks", "checks", "reviews", "xp", "attendance")
ID_COLUMNS = {"checks": "check_id", "reviews": "id", "xp": "id", "attendance": "id"}

FRIENDS_SCHEMA = T.StructType([T.StructField("peer", T.StringType()),
                               T.StructField("friend", T.StringType())])
PEERS_FILE_SCHEMA = T.StructType([f for f in SCHOOL_SCHEMAS["peers"].fields
                                  if f.name != "friends"])


def file_schema(table: str) -> T.StructType:
    if table == "peers":
        return PEERS_FILE_SCHEMA
    if table == "friends":
        return FRIENDS_SCHEMA
    return SCHOOL_SCHEMAS[table]


def export_frames(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The frames written by the export, one per folder."""
    peers = tables["peers"]
    out = {"peers": peers.select("peer", "birthday"),
           "friends": peers.select("peer", F.explode("friends").alias("friend"))}
    for t in ("tasks", "checks", "reviews", "xp", "attendance"):
        out[t] = tables[t].select([f.name for f in SCHOOL_SCHEMAS[t].fields])
    return out


def write_school_csv(spark: SparkSession, tables: dict[str, DataFrame], target: str,
                     overwrite: bool = False) -> DataFrame:
    """Write the school tables under ``target``; returns (table_name, rows_written).

    An existing target is refused unless ``overwrite`` is set.
    """
    if path_exists(spark, target) and not overwrite:
        raise FileExistsError(f"{target} exists; pass overwrite=True to replace it")
    counts = []
    for name, df in export_frames(tables).items():
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
        counts.append((name, spark.read.options(**READ_OPTIONS).schema(file_schema(name))
                       .csv(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows_written long")


def read_table_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one exported folder with its declared schema, by position.

    Header names don't matter.  If the file has one column less than the table,
    the id column is missing: the file is read without it and
    ids are numbered from 1 in file order (file path, then offset within the
    file, then position within the split).
    """
    schema = file_schema(table)
    id_col = ID_COLUMNS.get(table)
    columns = spark.read.options(**READ_OPTIONS).csv(folder).columns
    if id_col and len(columns) < len(schema.fields):
        body = T.StructType([f for f in schema.fields if f.name != id_col])
        raw = (spark.read.options(**READ_OPTIONS).schema(body).csv(folder)
               .select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_pos")))
        numbered = global_row_number(raw, [F.col("_file"), F.col("_block"), F.col("_pos")],
                                     "_rn")
        return numbered.select(F.col("_rn").cast("long").alias(id_col),
                               *[f.name for f in body.fields]).select(
            [f.name for f in schema.fields])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(folder)


def read_school_csv(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read every exported table; peers gets its friend lists back from ``friends``."""
    root = source.rstrip("/")
    tables = {t: read_table_csv(spark, f"{root}/{t}", t)
              for t in ("tasks", "checks", "reviews", "xp", "attendance")}
    peers = read_table_csv(spark, f"{root}/peers", "peers")
    friends = read_table_csv(spark, f"{root}/friends", "friends")
    # a list is rebuilt from the rows exported from that same list, so its
    # size is bounded by the stored row it came from; wrapping elements in a
    # struct keeps null entries, which collect_list would drop
    lists = friends.groupBy("peer").agg(
        F.transform(F.collect_list(F.struct("friend")), lambda s: s["friend"]).alias("friends"))
    tables["peers"] = peers.join(lists, "peer", "left").select("peer", "birthday", "friends")
    return tables
