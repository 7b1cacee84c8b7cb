"""Result files read back, and results compared as multisets.

``reload_csv`` writes a result as a headed CSV folder and reads it back with
header and inferred column types, as a downstream consumer of the job's
output would. ``csv_round_trip_diff`` checks that the CSV sink loses nothing:
it compares a result with its own CSV copy read back with the result's
schema and counts the rows each side has beyond the other. ``enriched_before``
gives a result as it was some days ago, for a comparison with today's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions.times import wall_clock_literal
from scorewise.operators.diff import diff_counts
from scorewise.plans.insights import enriched_bank_data
from scorewise.sources.csv import read_csv, write_csv
from scorewise.sources.tables import Tables, load_tables
from scorewise.workspace import new_folder


def reload_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as headed CSV and read it back with inferred types."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path)


def csv_round_trip_diff(df: DataFrame, path: str) -> DataFrame:
    """``diff_counts`` of ``df`` against its CSV copy at ``path`` read with ``df``'s schema."""
    write_csv(df, path)
    return diff_counts(df, read_csv(df.sparkSession, path, df.schema))


def run_results_csv_reload(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reload_csv(enriched_bank_data(t.accounts, t.reports, t.landed_files), new_folder(spark, "csv-reload"))


def enriched_before(tables: Tables, days: int) -> DataFrame:
    """The enriched bank data as it was ``days`` days before the newest file landed."""
    newest = tables.landed_files.agg(F.max("modified_at")).first()[0] or dt.datetime.min
    known = tables.landed_files.where(F.col("modified_at") <= wall_clock_literal(newest) - F.make_dt_interval(F.lit(days)))
    return enriched_bank_data(tables.accounts, tables.reports, known)


def run_table_diff(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of the enriched bank data are new or gone since 30 days before the newest file."""
    t = load_tables(spark, root)
    return diff_counts(enriched_bank_data(t.accounts, t.reports, t.landed_files), enriched_before(t, 30))
