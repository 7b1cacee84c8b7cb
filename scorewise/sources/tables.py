"""The three input tables as stored in a folder of Parquet files.

``accounts`` and ``reports`` hold the rows a JSON reader gives for the account
and report trees (nested structs, string leaves, a ``corrupt_record`` column
and each row's ``source_path``); ``landed_files`` is the listing of both
trees. A folder holds ``<name>.parquet`` for each of them. Reads are lazy, so
Catalyst prunes nested columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ACCOUNTS = "accounts"
REPORTS = "reports"
LANDED_FILES = "landed_files"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    accounts: DataFrame
    reports: DataFrame
    landed_files: DataFrame


class _FolderTables:
    """Tables of a folder, each read on first use (a read lists files and reads the footer)."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root, self._read = spark, root, {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = read_table(self._spark, self._root, name)
        return self._read[name]

    @property
    def accounts(self) -> DataFrame:
        return self._get(ACCOUNTS)

    @property
    def reports(self) -> DataFrame:
        return self._get(REPORTS)

    @property
    def landed_files(self) -> DataFrame:
        return self._get(LANDED_FILES)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Handles on the three tables under ``root``; each is read when first used."""
    return _FolderTables(spark, root)
