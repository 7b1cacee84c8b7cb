"""Headed CSV results.

Each result is a folder of part files with a header row. Padding is kept on
write and read (Spark trims it by default), nulls are written as empty
fields and empty strings as ``""``, so a result read back with its schema
holds the rows that were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_KEEP_TEXT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, null: str | None = None) -> None:
    """Overwrite the folder ``path`` with ``df`` as headed CSV.

    ``null`` is written for nulls. A result of one column needs it: its null
    row would be an empty line, which readers skip. Read it back with the same.

    ``single_file`` merges the result into one part file without a shuffle,
    keeping the row order of a sorted result; use it only for results whose
    size does not grow with the data.
    """
    out = df.coalesce(1) if single_file else df
    options = _KEEP_TEXT if null is None else {**_KEEP_TEXT, "nullValue": null}
    out.write.mode("overwrite").options(**options).csv(path)


# A null token no writer emits: with it, an unquoted empty field reads as null
# and a quoted empty field ("") as the empty string, as they were written.
_NEVER_WRITTEN = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, null: str = _NEVER_WRITTEN) -> DataFrame:
    """Read a headed CSV folder with ``schema``, or with inferred types when none is given.

    Values may span lines (quoted newlines), so each part file is parsed whole.
    """
    reader = spark.read.options(**_KEEP_TEXT).option("nullValue", null).option("multiLine", "true")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).option("enforceSchema", "false").csv(path)
