"""The insights as Structured Streaming jobs, updated as files land.

Each job takes streaming DataFrames shaped like the stored tables (for
example from ``scorewise.streaming.feeds``), keeps its state in the query's
checkpoint and writes its result through ``foreachBatch`` into a folder of
per-batch outputs (see ``scorewise.streaming.sinks``). ``read()`` returns the
current result.

* ``AverageScoreStream``: running sum and count of every readable score, a
  global streaming aggregation with one row of state.
* ``EmploymentCountStream``: running account counts per status.
* ``LatestFileStream``: per account key the best report file so far, a
  streaming aggregation keyed by account whose updates go to a change log.
* ``ScoreRangesStream`` and ``EnrichedBankDataStream``: every listed file, report
  line and account row goes into a log that drops the lines of outranked
  report files (see ``scorewise.streaming.latest``). The histogram and the
  enriched rows are read from that log, so a reader always sees whole batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from scorewise.operators.histogram import dense_histogram
from scorewise.operators.latest import latest_per_key
from scorewise.plans.insights import RANGE_WIDTH, account_rows, employment_counts, enrich_rows
from scorewise.plans.reports import report_files, scores_of
from scorewise.schemas import ENRICHED_BANK_DATA
from scorewise.streaming.latest import LatestLinesLog, landing_events
from scorewise.streaming.sinks import ChangeLogSink, SnapshotSink


def _start(
    stream: DataFrame, mode: str, handler, checkpoint: str, available_now: bool, state_partitions: int | None
) -> StreamingQuery:
    """Start ``stream`` into ``handler`` through ``foreachBatch``.

    ``state_partitions`` sets how many partitions hold the query's state. It
    is read when the query first starts and then kept in its checkpoint, so
    it should match the expected state size; by default the session's
    shuffle width is used. The session setting is restored once the query
    has taken its own copy of the configuration.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if state_partitions is None:
        return writer.start()
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


class AverageScoreStream:
    SCHEMA = StructType([StructField("avg_score", DoubleType())])

    def __init__(self, spark: SparkSession, output: str, checkpoint: str, state_partitions: int | None = None):
        self.sink = SnapshotSink(spark, output, self.SCHEMA)
        self.checkpoint = checkpoint
        self.state_partitions = state_partitions

    def start(self, reports: DataFrame, available_now: bool = True) -> StreamingQuery:
        totals = scores_of(reports).agg(F.sum("score").alias("s"), F.count("score").alias("n"))

        def handle(batch: DataFrame, batch_id: int) -> None:
            self.sink.write(batch.select(F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("avg_score")), batch_id)

        return _start(totals, "complete", handle, self.checkpoint, available_now, self.state_partitions)

    def read(self) -> DataFrame:
        return self.sink.read()


class EmploymentCountStream:
    SCHEMA = StructType([StructField("employment_status", StringType()), StructField("number_of_users", LongType())])

    def __init__(self, spark: SparkSession, output: str, checkpoint: str, state_partitions: int | None = None):
        self.sink = SnapshotSink(spark, output, self.SCHEMA)
        self.checkpoint = checkpoint
        self.state_partitions = state_partitions

    def start(self, accounts: DataFrame, available_now: bool = True) -> StreamingQuery:
        counts = employment_counts(account_rows(accounts))
        return _start(counts, "complete", self.sink.write, self.checkpoint, available_now, self.state_partitions)

    def read(self) -> DataFrame:
        return self.sink.read()


class LatestFileStream:
    SCHEMA = StructType(
        [StructField("account_key", StringType()), StructField("source_path", StringType()),
         StructField("report_number", LongType())]
    )

    def __init__(self, spark: SparkSession, output: str, checkpoint: str, state_partitions: int | None = None):
        self.sink = ChangeLogSink(spark, output, self.SCHEMA, ["account_key"])
        self.checkpoint = checkpoint
        self.state_partitions = state_partitions

    def start(self, listing: DataFrame, available_now: bool = True) -> StreamingQuery:
        files = report_files(listing)
        best = latest_per_key(files, "account_key", "report_number", "path").withColumnRenamed("path", "source_path")
        return _start(best, "update", self.sink.write, self.checkpoint, available_now, self.state_partitions)

    def read(self) -> DataFrame:
        return self.sink.read()


class _LatestLinesStream:
    """One query that puts landing events into a log, each batch exactly once."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str, compact_every: int | None = 50):
        self.log = LatestLinesLog(spark, output, compact_every)
        self.checkpoint = checkpoint

    def _follow(self, events: DataFrame, available_now: bool) -> StreamingQuery:
        return _start(events, "append", self.log.write, self.checkpoint, available_now, None)


class ScoreRangesStream(_LatestLinesStream):
    """The score histogram over every account's latest report file."""

    def __init__(
        self, spark: SparkSession, output: str, checkpoint: str, width: int = RANGE_WIDTH, compact_every: int | None = 50
    ):
        super().__init__(spark, output, checkpoint, compact_every)
        self.width = width

    def start(self, listing: DataFrame, reports: DataFrame, available_now: bool = True) -> StreamingQuery:
        return self._follow(landing_events(listing, reports), available_now)

    def read(self) -> DataFrame:
        return dense_histogram(self.log.latest_lines().select(F.explode("scores").alias("score")), "score", self.width)


class EnrichedBankDataStream(_LatestLinesStream):
    """Accounts beside the bank totals of their latest report file.

    An account's rows change in the batch that brings its newer file. Where a
    file is listed in one batch and its lines arrive in a later one, the
    account has no rows in between, as with an empty file.
    """

    def start(
        self, listing: DataFrame, reports: DataFrame, accounts: DataFrame, available_now: bool = True
    ) -> StreamingQuery:
        return self._follow(landing_events(listing, reports, accounts), available_now)

    def read(self) -> DataFrame:
        return enrich_rows(self.log.accounts(), self.log.latest_lines()).select(*ENRICHED_BANK_DATA.fieldNames())
