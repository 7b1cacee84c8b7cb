"""Schemas of the JSON trees and of the typed tables built from them.

Reading JSON with an explicit schema skips the inference pass over every
file and keeps an empty tree readable. The report schema only names the
fields the analyses use; Spark ignores the rest of each document.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CORRUPT_RECORD = "corrupt_record"


def _s(*fields: StructField) -> StructType:
    return StructType(list(fields))


def _f(name: str, dtype, nullable: bool = True) -> StructField:
    return StructField(name, dtype, nullable)


BANK_TOTALS = _s(
    _f("total_number_of_bank_active_accounts", StringType()),
    _f("total_outstanding_balance_on_bank_active_accounts", StringType()),
)

REPORT_DOCUMENT = _s(
    _f("user_uuid", StringType()),
    _f(
        "report",
        _s(
            _f("score_block", _s(_f("delphi", ArrayType(_s(_f("score", StringType())))))),
            _f("summary", _s(_f("payment_profiles", _s(_f("cpa", _s(_f("bank", BANK_TOTALS))))))),
        ),
    ),
    _f(CORRUPT_RECORD, StringType()),
)

ACCOUNT_USER = _s(
    _f("id", LongType()),
    _f("employment_status", StringType()),
    _f("bank_name", StringType()),
    _f("residential_status", StringType()),
    _f("date_of_birth", StringType()),
)

ACCOUNT_DOCUMENT = _s(
    _f("uuid", StringType()),
    _f("market_id", StringType()),
    _f("account_id", LongType()),
    _f("created_timestamp", LongType()),
    _f("updated_timestamp", LongType()),
    _f("deleted_timestamp", LongType()),
    _f("schema_version", StringType()),
    _f("account", _s(_f("user", ACCOUNT_USER))),
    _f(CORRUPT_RECORD, StringType()),
)

LANDED_FILE = _s(
    _f("path", StringType(), False),
    _f("size_bytes", LongType(), False),
    _f("modified_at", TimestampType(), False),
)

REPORT_LINE = _s(
    _f("source_path", StringType()),
    _f("account_key", StringType()),
    _f("report_number", LongType()),
    _f("landed_at", TimestampType()),
    _f("user_uuid", StringType()),
    _f("scores", ArrayType(DoubleType(), False)),
    _f("number_of_active_accounts", IntegerType()),
    _f("total_outstanding_balance", DoubleType()),
    _f("is_malformed", BooleanType()),
)

ENRICHED_BANK_DATA = _s(
    _f("user_uuid", StringType()),
    _f("employment_status", StringType()),
    _f("bank_name", StringType()),
    _f("number_of_active_accounts", IntegerType()),
    _f("total_outstanding_balance", DoubleType()),
)
