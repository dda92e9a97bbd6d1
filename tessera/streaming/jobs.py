"""Structured Streaming jobs: running totals kept current as input files arrive.

Every job keeps its progress (the files taken and the aggregation state) in
a checkpoint folder, so a stopped job resumes where it left off: each file
is taken exactly once and no row is lost or counted twice.

Results that are updated in place go to a *keyed table*: each micro-batch
writes the rows it changed into its own ``_epoch=<id>`` partition, replacing
that partition if the batch is run again after a failure, and a reader takes
the row of the latest epoch for every key. Appended results use Spark's
file sink, whose commit log makes appends exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tessera.functions.dates import parse_date, weekday_label
from tessera.plans.movies import genre_counts
from tessera.plans.staff import high_earners
from tessera.session import work_dir
from tessera.sources.ingest import QUARANTINE_COLUMNS, parse_ratings
from tessera.sources.lines import number_lines, raw_line_columns, resolve_folder
from tessera.sources.tables import file_system, table_path

EPOCH = "_epoch"


def stream_table(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of a Parquet table read as a stream of arriving files.

    ``path`` is a folder of Parquet files, or one Parquet file, whose folder
    is then watched for that name only. The schema is fixed from the
    current files, never inferred per batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location, files = file_system(spark, path)
    found = files.getFileStatus(location)
    if found.isFile():
        return reader.option("pathGlobFilter", location.getName()).parquet(found.getPath().getParent().toString())
    return reader.parquet(path)


class KeyedTable:
    """A Parquet table of the latest value per key, updated by micro-batches."""

    def __init__(self, path: str, keys: Sequence[str], schema: StructType | None = None):
        self.path = path
        self.keys = list(keys)
        self.schema = schema

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Store one micro-batch's changed rows; rerunning an epoch replaces its partition."""
        (
            batch.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: for every key, the row of the latest epoch that wrote it."""
        reader = spark.read
        if self.schema is not None:
            reader = reader.schema(StructType([*self.schema.fields, StructField(EPOCH, LongType())]))
        stored = reader.parquet(self.path)
        values = [c for c in stored.columns if c not in self.keys and c != EPOCH]
        latest = F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v")
        return stored.groupBy(*self.keys).agg(latest).select(
            *self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]
        )


def start_stream(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Start the stream from its checkpoint; with ``available_now`` wait until it has taken all there is."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def update_keyed_table(
    result: DataFrame, table: KeyedTable, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a keyed table."""
    table.schema = result.schema
    writer = result.writeStream.outputMode("update").foreachBatch(table.write_batch)
    return start_stream(writer, checkpoint_dir, available_now)


# ---------------------------------------------------------------- jobs


def genre_counts_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> KeyedTable:
    """Genre counts kept current while movie-list files arrive, published to a keyed table."""
    movies = stream_table(spark, source, max_files_per_trigger)
    table = KeyedTable(table_dir, ["genre"])
    update_keyed_table(genre_counts(movies), table, checkpoint_dir, available_now)
    return table


def lenient_weekday_totals(trips: DataFrame) -> DataFrame:
    """Trips and vehicles per base and lenient weekday ('' for an unparsable date)."""
    day = F.coalesce(weekday_label(parse_date("trip_date", lenient=True)), F.lit(""))
    return trips.withColumn("day", day).groupBy("base", "day").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("vehicles").cast("long").alias("vehicles")
    )


def weekday_trips_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> KeyedTable:
    """Running trip and vehicle totals per base and weekday; late reports still count."""
    trips = stream_table(spark, source, max_files_per_trigger)
    table = KeyedTable(table_dir, ["base", "day"])
    update_keyed_table(lenient_weekday_totals(trips), table, checkpoint_dir, available_now)
    return table


def movie_mean_rating_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> KeyedTable:
    """Per-movie count of non-null ratings and their running mean, upserted by movie id."""
    ratings = stream_table(spark, source, max_files_per_trigger)
    result = ratings.groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    table = KeyedTable(table_dir, ["movie_id"])
    update_keyed_table(result, table, checkpoint_dir, available_now)
    return table


def ratings_daily_window_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    lateness: str = "46 days",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> KeyedTable:
    """Ratings per UTC day by event time, with late rows counted in their own day.

    The watermark trails the latest event time by ``lateness``; a day's
    state is dropped only after that, so rows up to that late still count,
    and the state held stays bounded however long the stream runs.
    """
    ratings = stream_table(spark, source, max_files_per_trigger)
    timed = ratings.where(F.col("rated_at").isNotNull()).withWatermark("rated_at", lateness)
    result = timed.groupBy(F.window("rated_at", "1 day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"), F.avg("rating").alias("avg_rating")
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n_rows",
        "n_rated",
        "avg_rating",
    )
    table = KeyedTable(table_dir, ["window_start"])
    update_keyed_table(result, table, checkpoint_dir, available_now)
    return table


def high_earners_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> str:
    """Append each complete staff row at or above the bound, exactly once, to a Parquet folder."""
    staff = stream_table(spark, source, max_files_per_trigger)
    writer = high_earners(staff).writeStream.outputMode("append").format("parquet").option("path", output_dir)
    start_stream(writer, checkpoint_dir, available_now)
    return output_dir


def ratings_once_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> str:
    """Append every rating event to a Parquet folder once, however late or often it is sent again.

    Rows are one event if all four columns are equal; nulls equal each other, and so do NaNs and both
    zeros. As copies may come at any distance, the events seen are kept in the stream's state
    for good, spread over its partitions by hash. For long logs let the session keep that state on disk
    (``spark.sql.streaming.stateStore.providerClass`` for RocksDB).
    """
    ratings = stream_table(spark, source, max_files_per_trigger).select("user_id", "movie_id", "rating", "rated_at")
    # State compares bytes, and these differ between the zeros and between NaNs.
    alike = F.when(F.isnan("rating"), F.lit(float("nan"))).otherwise(F.col("rating") + F.lit(0.0))
    once = ratings.withColumn("rating", alike).dropDuplicates()
    start_stream(once.writeStream.outputMode("append").format("parquet").option("path", output_dir), checkpoint_dir, available_now)
    return output_dir


def ingest_ratings_stream(
    spark: SparkSession,
    folder: str,
    target_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[str, str]:
    """Ingest rating-log text files (named ``ratings.dat``) as they land under ``folder``.

    Each micro-batch numbers the lines of its files, parses them, and
    writes good rows to the target table and bad lines to the quarantine
    table, each in the batch's own epoch partition; the stream checkpoint
    records which files were taken, so a file is taken once across restarts.
    """
    folder = resolve_folder(folder)
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "ratings.dat")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = raw_line_columns(reader.text(folder))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        lines = number_lines(batch, folder).persist()
        parsed = parse_ratings(lines)
        for df, path in ((parsed.good, target_dir), (parsed.bad.select(*QUARANTINE_COLUMNS), quarantine_dir)):
            (
                df.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(EPOCH)
                .parquet(path)
            )
        lines.unpersist()

    start_stream(raw.writeStream.foreachBatch(write_batch), checkpoint_dir, available_now)
    return target_dir, quarantine_dir


# ---------------------------------------------------------------- reference SQL

# Once the whole rating log is consumed: per-movie non-null rating count and mean.
MOVIE_MEAN_RATING_SQL = """
SELECT movie_id, CAST(count(rating) AS BIGINT) AS n_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id
"""

# Once the whole rating log is consumed: rows per UTC day of rated_at.
RATINGS_DAILY_WINDOW_SQL = """
SELECT time_bucket(INTERVAL 1 day, timezone('UTC', rated_at)) AS window_start,
       time_bucket(INTERVAL 1 day, timezone('UTC', rated_at)) + INTERVAL 1 day AS window_end,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(rating) AS BIGINT) AS n_rated, avg(rating) AS avg_rating
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1, 2
"""


# Once the whole rating log is consumed: each distinct event.
RATINGS_ONCE_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings"


# ---------------------------------------------------------------- runs over stored tables


def _run_keyed(spark: SparkSession, data_dir: str, name: str, relation: str, job) -> DataFrame:
    base = work_dir(spark, name)
    table = job(spark, table_path(data_dir, relation), f"{base}/table", f"{base}/checkpoint")
    return table.read(spark)


def genre_counts_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the movie list through the genre count job; return the published table."""
    return _run_keyed(spark, data_dir, "genre_counts_stream", "movies", genre_counts_stream)


def weekday_trips_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip reports through the weekday totals job; return the keyed table."""
    return _run_keyed(spark, data_dir, "weekday_trips_stream", "trips", weekday_trips_stream).select(
        "base", "day", "trips", "vehicles"
    )


def movie_mean_rating_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating log through the per-movie mean job; return the keyed table."""
    return _run_keyed(spark, data_dir, "movie_mean_rating_stream", "ratings", movie_mean_rating_stream)


def ratings_daily_window_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating log through the daily event-time windows; return the keyed table."""
    return _run_keyed(spark, data_dir, "ratings_daily_window_stream", "ratings", ratings_daily_window_stream)


def high_earners_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staff table through the high-earner filter; return the appended rows."""
    base = work_dir(spark, "high_earners_stream")
    out = high_earners_stream(spark, table_path(data_dir, "employees"), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(out).select("emp_id", "salary")


def ratings_once_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating log through the removal of resent rows; return the appended events."""
    base = work_dir(spark, "ratings_once_stream")
    return spark.read.parquet(
        ratings_once_stream(spark, table_path(data_dir, "ratings"), f"{base}/out", f"{base}/checkpoint")
    )


# Stored layouts of the ingest targets, so that an empty table reads as empty.
INGESTED_RATINGS_SCHEMA = (
    "path string, line_no bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp, _epoch bigint"
)
QUARANTINE_SCHEMA = "path string, line_no bigint, value string, reason string, _epoch bigint"


def read_ingested(spark: SparkSession, path: str, schema: str = INGESTED_RATINGS_SCHEMA) -> DataFrame:
    """Rows written by :func:`ingest_ratings_stream`, without the epoch column."""
    return spark.read.schema(schema).parquet(path).drop(EPOCH)
