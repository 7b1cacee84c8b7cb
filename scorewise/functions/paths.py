"""Facts read from landed file paths.

Report history lives in the path: ``reports/<landing day>/<account key>/<n>.json``.
The parent folder names the account and the whole number in the file name
orders its reports, higher being newer. Account documents are
``accounts/<export day>/<uuid>.json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATA_SUFFIX = ".json"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_data_file(path: Column | str) -> Column:
    """True for paths ending in ``.json``; the match is case-sensitive."""
    return _as_column(path).endswith(DATA_SUFFIX)


def tree(path: Column | str) -> Column:
    """First path segment, such as ``accounts`` or ``reports``."""
    return F.substring_index(_as_column(path), "/", 1)


def parent_folder(path: Column | str) -> Column:
    """Name of the folder holding the file: the account key of a report.

    Built from ``substring_index`` rather than a split, so no array is made
    per row; a path without a folder gives null.
    """
    p = _as_column(path)
    return F.when(p.contains("/"), F.substring_index(F.substring_index(p, "/", -2), "/", 1))


def file_name(path: Column | str) -> Column:
    return F.substring_index(_as_column(path), "/", -1)


def file_stem(path: Column | str) -> Column:
    """File name without its final ``.json`` suffix."""
    name = file_name(path)
    return F.when(name.endswith(DATA_SUFFIX), F.left(name, F.length(name) - len(DATA_SUFFIX))).otherwise(name)


def report_number(path: Column | str) -> Column:
    """The file name before ``.json`` as a bigint when it is all digits.

    ``7-copy.json`` and ``latest_3.json`` give null, and so does a run of
    digits too long for 64 bits.
    """
    stem = file_stem(path)
    all_digits = (F.length(stem) > 0) & (F.translate(stem, "0123456789", "") == "")
    return F.when(all_digits, stem.try_cast("bigint"))


def is_report_file(path: Column | str) -> Column:
    """Listed report data files: under ``reports/`` and ending in ``.json``."""
    p = _as_column(path)
    return p.startswith("reports/") & is_data_file(p)


def is_account_file(path: Column | str) -> Column:
    p = _as_column(path)
    return p.startswith("accounts/") & is_data_file(p)
