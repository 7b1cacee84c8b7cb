"""Small invented account and report trees for tests.

Every uuid, bank, score and balance here is made up for the tests. Tables
are built in the stored-table shape (as the JSON reader gives them) and can
also be written out as real JSON trees for the reader tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, StringType, TimestampNTZType

from scorewise.schemas import ACCOUNT_DOCUMENT, LANDED_FILE, REPORT_DOCUMENT
from scorewise.sources.tables import Tables

REPORT_ROW = StructType(
    [
        StructField("source_path", StringType()),
        StructField("file_modified_at", TimestampNTZType()),
        *[f for f in REPORT_DOCUMENT.fields],
    ]
)
ACCOUNT_ROW = StructType([*ACCOUNT_DOCUMENT.fields, StructField("source_path", StringType())])

BASE_TIME = dt.datetime(2019, 1, 1, 8, 0, 0)


def report_doc(uuid, scores=None, active=None, balance=None, delphi="list"):
    """A report document; ``scores`` is a list of score texts or None."""
    if delphi == "list":
        block = {"delphi": None if scores is None else [{"score": s} for s in scores]}
    else:
        block = None
    return {
        "user_uuid": uuid,
        "report": {
            "score_block": block,
            "summary": {
                "payment_profiles": {
                    "cpa": {
                        "bank": {
                            "total_number_of_bank_active_accounts": active,
                            "total_outstanding_balance_on_bank_active_accounts": balance,
                        }
                    }
                }
            },
        },
    }


def account_doc(uuid, status, bank, account_id=1):
    return {
        "uuid": uuid,
        "market_id": "GB",
        "account_id": account_id,
        "created_timestamp": 1_500_000_000_000,
        "updated_timestamp": 1_500_000_100_000,
        "deleted_timestamp": None,
        "schema_version": "1",
        "account": {"user": {"id": account_id, "employment_status": status, "bank_name": bank,
                             "residential_status": None, "date_of_birth": None}},
    }


@dataclass
class Tree:
    """Files of a landing tree: path -> (lines, landing time). A line is a dict or raw text."""

    files: dict[str, tuple[list, dt.datetime]] = field(default_factory=dict)
    extra: dict[str, tuple[int, dt.datetime]] = field(default_factory=dict)

    def add(self, path: str, lines: list, minutes: int = 0) -> "Tree":
        self.files[path] = (lines, BASE_TIME + dt.timedelta(minutes=minutes))
        return self

    def add_other(self, path: str, size: int = 10, minutes: int = 0) -> "Tree":
        """A listed file no job reads (checksum, temporary or upper-case name)."""
        self.extra[path] = (size, BASE_TIME + dt.timedelta(minutes=minutes))
        return self

    @staticmethod
    def _text(line) -> str:
        return line if isinstance(line, str) else json.dumps(line)

    def tables(self, spark: SparkSession) -> Tables:
        reports, accounts, listing = [], [], []
        for path, (lines, at) in self.files.items():
            size = sum(len(self._text(x)) + 1 for x in lines)
            listing.append((path, size, at))
            if not path.endswith(".json"):
                continue
            for line in lines:
                if path.startswith("reports/"):
                    if isinstance(line, str):
                        reports.append((path, at, None, None, line))
                    else:
                        reports.append((path, at, line["user_uuid"], line["report"], None))
                else:
                    if isinstance(line, str):
                        accounts.append((None,) * 8 + (line, path))
                    else:
                        accounts.append(tuple(line[c] for c in ACCOUNT_DOCUMENT.fieldNames()[:-1]) + (None, path))
        for path, (size, at) in self.extra.items():
            listing.append((path, size, at))
        return Tables(
            accounts=spark.createDataFrame(accounts, ACCOUNT_ROW),
            reports=spark.createDataFrame(reports, REPORT_ROW),
            landed_files=spark.createDataFrame(listing, LANDED_FILE),
        )

    def write(self, root: str) -> None:
        """Write real files under ``root`` (``accounts/`` and ``reports/`` trees)."""
        for path, (lines, at) in self.files.items():
            full = os.path.join(root, path)
            os.makedirs(os.path.dirname(full), exist_ok=True)
            with open(full, "w") as fh:
                fh.write("".join(self._text(x) + "\n" for x in lines))
            stamp = at.replace(tzinfo=dt.timezone.utc).timestamp()
            os.utime(full, (stamp, stamp))
        for path, (size, at) in self.extra.items():
            full = os.path.join(root, path)
            os.makedirs(os.path.dirname(full), exist_ok=True)
            with open(full, "w") as fh:
                fh.write("x" * size)


def small_fixture() -> Tree:
    """Two employed users at one bank and a student at another; seven reports.

    Scores sit on range edges on purpose: all reports average 1077 / 7, and
    the latest files are a/6.json and b/7.json.
    """
    t = Tree()
    t.add("accounts/2019-01-01/a.json", [account_doc("a", "FT_EMPLOYED", "BANK_1", 1)])
    t.add("accounts/2019-01-01/b.json", [account_doc("b", "FT_EMPLOYED", "BANK_1", 2)])
    t.add("accounts/2019-01-01/c.json", [account_doc("c", "STUDENT", "BANK_2", 3)])
    rows = [
        ("a", 1, "0", "3", "900"), ("a", 2, "50", "3", "800"), ("a", 3, "100", "2", "700"),
        ("a", 4, "101", "2", "600"), ("a", 5, "150", "2", "500"), ("a", 6, "176", "1", "398"),
        ("b", 7, "500", "0", "0"),
    ]
    for i, (user, n, score, active, balance) in enumerate(rows):
        t.add(f"reports/2019-01-0{1 + i % 3}/{user}/{n}.json", [report_doc(user, [score], active, balance)], i)
    return t


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
