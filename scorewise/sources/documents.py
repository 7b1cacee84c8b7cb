"""Parses account and report documents, one JSON text per line.

Documents come under two namings: this library's own (``user_uuid``,
``score_block``, ``employment_status``) and that of the systems that write
them (``user-uuid``, ``ScoreBlock``, ``employmentStatus``). Each line is read
by the names it holds, so a tree may change from one to the other, and both
give the same rows.

Scores stand at score block, Delphi, score, and any of the three may be the
list. Whichever it is, the result is one list of scores.

A line that isn't valid JSON, or holds a value of the wrong type, gives null
fields and keeps its raw text in ``corrupt_record``.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from scorewise.schemas import ACCOUNT_DOCUMENT, CORRUPT_RECORD, REPORT_DOCUMENT

#: Report fields whose names in the source don't follow from ours.
REPORT_NAMES = {
    "user_uuid": "user-uuid",
    "score_block": "ScoreBlock",
    "delphi": "Delphi",
    "score": "Score",
    "summary": "Summary",
    "payment_profiles": "Payment_Profiles",
    "cpa": "CPA",
    "bank": "Bank",
    "total_number_of_bank_active_accounts": "Total_number_of_Bank_Active_accounts_",
    "total_outstanding_balance_on_bank_active_accounts": "Total_outstanding_balance_on_Bank_active_accounts",
}


def _camel_case(name: str) -> str:
    return name if name == CORRUPT_RECORD else re.sub("_(.)", lambda m: m[1].upper(), name)


ACCOUNT_NAMES = {name: _camel_case(name) for name in (*ACCOUNT_DOCUMENT.fieldNames(), *ACCOUNT_DOCUMENT["account"].dataType["user"].dataType.fieldNames())}


def _as_written(schema: DataType, names: dict[str, str]) -> DataType:
    """``schema`` under other names, with the score block as raw text."""
    if not isinstance(schema, StructType):
        return schema
    return StructType([StructField(names.get(f.name, f.name), StringType() if f.name == "score_block" else _as_written(f.dataType, names)) for f in schema])


def _holds_any(text: Column, names: dict[str, str]) -> Column:
    """Whether a JSON text has a field under one of the source's names; quotes inside values are escaped and don't match."""
    changed = sorted({re.escape(source) for own, source in names.items() if own != source})
    return text.rlike(f'"({"|".join(changed)})"\\s*:')


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _elements(value: Column) -> Column:
    """A JSON list's elements; any other value is its own only element, and a missing one gives null."""
    alone = lambda v: F.when(v.isNotNull() & ~F.is_variant_null(v), F.array(v))
    return _with(value, lambda v: F.coalesce(F.try_variant_get(v, "$", "array<variant>"), alone(v)))


def _score_block(raw: Column, names: dict[str, str]) -> Column:
    """The typed score block from its JSON text."""
    delphi, score = (f"$.{names.get(name, name)}" for name in ("delphi", "score"))
    blocks = _elements(F.try_parse_json(raw))
    known = F.filter(F.transform(blocks, lambda block: _elements(F.try_variant_get(block, delphi, "variant"))), lambda found: found.isNotNull())

    def scores(entry: Column) -> Column:
        found = _with(F.try_variant_get(entry, score, "variant"), lambda one: F.coalesce(F.try_variant_get(one, "$", "array<variant>"), F.array(one)))
        return F.transform(found, lambda v: F.struct(F.try_variant_get(v, "$", "string").alias("score")))

    found = _with(known, lambda lists: F.when(F.size(lists) > 0, F.flatten(F.transform(F.flatten(lists), scores))))
    return F.when(raw.isNotNull(), F.struct(found.alias("delphi")))


def _parsed(lines: DataFrame, schema: StructType, names: dict[str, str]) -> DataFrame:
    """``lines`` that aren't blank, with ``value`` parsed into ``document`` under our own names."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD}
    own = _as_written(schema, {})
    source = F.from_json("value", _as_written(schema, names), options).cast(own)
    document = F.when(_holds_any(F.col("value"), names), source).otherwise(F.from_json("value", own, options))
    return lines.where(F.trim("value") != "").withColumn("document", document)


def _fields(schema: StructType) -> list[Column]:
    """The document's fields; a malformed line keeps only its raw text, never half of its values."""
    corrupt = F.col(f"document.{CORRUPT_RECORD}")
    return [*(F.when(corrupt.isNull(), F.col(f"document.{n}")).alias(n) for n in schema.fieldNames() if n != CORRUPT_RECORD), corrupt.alias(CORRUPT_RECORD)]


def parse_accounts(lines: DataFrame) -> DataFrame:
    """Account rows from lines of text: ``value`` becomes the document's fields, other columns stay."""
    return _parsed(lines, ACCOUNT_DOCUMENT, ACCOUNT_NAMES).select(*_fields(ACCOUNT_DOCUMENT), *[c for c in lines.columns if c != "value"])


def parse_reports(lines: DataFrame) -> DataFrame:
    """Report rows from lines of text: ``value`` becomes the document's fields, other columns stay."""
    rows = _parsed(lines, REPORT_DOCUMENT, REPORT_NAMES).select(*[c for c in lines.columns if c != "value"], _holds_any(F.col("value"), REPORT_NAMES).alias("__source"), *_fields(REPORT_DOCUMENT))
    raw = F.col("report.score_block")
    block = F.when(F.col("__source"), _score_block(raw, REPORT_NAMES)).otherwise(_score_block(raw, {}))
    report = F.when(F.col("report").isNotNull(), F.struct(block.alias("score_block"), F.col("report.summary").alias("summary")))
    return rows.withColumn("report", report.cast(REPORT_DOCUMENT["report"].dataType)).drop("__source")
