"""Copies of the tables that name no person, for analysts outside the team.

Account keys become pseudonyms that depend on a secret; personal fields and
unparsed texts are emptied. All insights run on the copies as they are.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorewise.plans.job import read_insights, run_over_tables
from scorewise.schemas import CORRUPT_RECORD
from scorewise.sources import fs
from scorewise.sources.tables import ACCOUNTS, LANDED_FILES, REPORTS, Tables, load_tables, table_path
from scorewise.workspace import new_folder

PERSONAL_FIELDS = ("emails", "phones", "legacy", "user.id", "user.name", "user.date_of_birth", "user.address_history")

# What stands before, in and after the part of a path that names an account.
_DOCUMENT = r"(?s)^(accounts/(?:.*/)?)([^/]*?)((?:\.[^./]*)?)$"
_REPORT = r"(?s)^(reports/(?:.*/)?)([^/]+)(/[^/]*)$"


class Pseudonyms:
    """Keyed hashes of account keys.

    The secret reaches the tasks as the value of a subquery, not as a literal,
    so query plans and event logs don't show it.
    """

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._secret = spark.createDataFrame([(secret,)], "secret string").select(F.sha2("secret", 256))

    def of(self, key: Column) -> Column:
        """The key's pseudonym, 64 hex digits; null for null."""
        secret = self._secret.scalar()
        return F.sha2(F.concat(secret, F.sha2(F.concat(secret, key), 256)), 256)

    def in_path(self, path: Column) -> Column:
        """The path with the account it names replaced: a report's folder, an account document's file name."""
        above, key, below = (F.concat(F.regexp_extract(path, _DOCUMENT, i), F.regexp_extract(path, _REPORT, i)) for i in (1, 2, 3))
        return F.when(above != "", F.concat(above, self.of(key), below)).otherwise(path)


def _emptied(record: Column, dtype: StructType, below: str = "") -> Column:
    """The record with its personal fields set to null.

    It is put together anew: a chain of ``withField`` calls reads the record
    once per field at every level, which is more code than Spark compiles.
    """
    fields = []
    for field in dtype.fields:
        path, value = below + field.name, record[field.name]
        if path in PERSONAL_FIELDS:
            value = F.lit(None).cast(field.dataType)
        elif any(p.startswith(f"{path}.") for p in PERSONAL_FIELDS):
            value = _emptied(value, field.dataType, f"{path}.")
        fields.append(value.alias(field.name))
    return F.when(record.isNotNull(), F.struct(*fields))


def pseudonymised(tables: Tables, secret: str) -> Tables:
    """The three tables under pseudonyms; rows, repeats and nulls stay.

    One key has one pseudonym in every table and place, and the same secret
    gives the same pseudonyms in every run.
    """
    names = Pseudonyms(tables.accounts.sparkSession, secret)
    malformed = F.when(F.col(CORRUPT_RECORD).isNotNull(), F.lit("malformed"))
    path = names.in_path(F.col("source_path"))
    accounts = tables.accounts.withColumns(
        {
            "uuid": names.of(F.col("uuid")),
            "account_id": F.lit(None).cast("bigint"),
            "account": _emptied(F.col("account"), tables.accounts.schema["account"].dataType),
            CORRUPT_RECORD: malformed,
            "source_path": path,
        }
    )
    reports = tables.reports.withColumns({"user_uuid": names.of(F.col("user_uuid")), CORRUPT_RECORD: malformed, "source_path": path})
    return Tables(accounts, reports, tables.landed_files.withColumn("path", names.in_path(F.col("path"))))


def write_release(tables: Tables, secret: str, folder: str) -> None:
    """Write the pseudonymised tables below ``folder``, as ``load_tables`` reads them."""
    copies = pseudonymised(tables, secret)
    for name, table in ((ACCOUNTS, copies.accounts), (REPORTS, copies.reports), (LANDED_FILES, copies.landed_files)):
        table.write.parquet(table_path(folder, name))


def run_pseudonymised_release(spark: SparkSession, root: str) -> DataFrame:
    """Release the tables in ``root`` under a fresh secret; return the four insights over the copies."""
    folder, output = new_folder(spark, "release"), new_folder(spark, "insights-of-release")
    write_release(load_tables(spark, root), secrets.token_hex(32), folder)
    fs.make_folder(spark, output)
    run_over_tables(load_tables(spark, folder), output)
    return read_insights(spark, output)
