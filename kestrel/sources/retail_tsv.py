"""Headerless tab-separated exports of the retail tables, with CSV quoting.

A value holding a tab, quote or line break is quoted with doubled quotes;
null is an empty unquoted field and the empty string a quoted empty field,
so the two stay apart through a round trip.  Every column is read as text,
by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.tables import RETAIL_SCHEMAS



# Marker the parser substitutes for an unquoted empty field; it differs from
# the quoted empty field's value, so the reader can tell null from "".
_NULL_MARK = "\u0000null\u0000"


def _options(reading: bool) -> dict[str, str]:
    opts = {"header": "false", "sep": "\t", "quote": '"', "escape": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if reading:
        opts.update({"multiLine": "true", "nullValue": _NULL_MARK, "emptyValue": ""})
    else:
        opts.update({"nullValue": "", "emptyValue": '""'})
    return opts


def write_retail_tsv(tables: dict[str, DataFrame], target: str) -> None:
    for name, df in tables.items():
        df.write.mode("overwrite").options(**_options(False)).csv(f"{target.rstrip('/')}/{name}")


def read_retail_tsv(spark: SparkSession, source: str, names=None) -> dict[str, DataFrame]:
    """Read the exported tables with an explicit all-text schema."""
    names = names or tuple(RETAIL_SCHEMAS)
    return {n: spark.read.options(**_options(True)).schema(RETAIL_SCHEMAS[n])
                 .csv(f"{source.rstrip('/')}/{n}") for n in names}
