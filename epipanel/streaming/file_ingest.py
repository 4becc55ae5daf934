"""Ingest vaccination CSV files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.plans.deliveries import parse_deliveries
from epipanel.session import run_concurrently, materialize, create_small_dataframe
from epipanel.sources.csv_lines import number_lines
from epipanel.sources.file_order import with_file_metadata
from epipanel.streaming.base import StreamJob

_RESULT_SCHEMA = (
    "file_name string, loaded_rows bigint, rejected_rows bigint, locations bigint, "
    "first_date date, last_date date"
)


class FileIngest(StreamJob):
    """Appends each file in a landing directory to the typed ``reports`` table exactly once.

    Files must appear atomically, e.g. by being renamed into the directory. Each file is parsed
    with its own header; invalid lines are quarantined with their file name and line number.
    """

    def __init__(self, spark: SparkSession, output_dir: str, landing_dir: str):
        super().__init__(spark, output_dir)
        self.landing = landing_dir
        self.reports = self.table("reports")
        self.files = self.table("files")

    def arriving_lines(self, max_files: int | None = None) -> DataFrame:
        """Return the job's input stream of lines, reading at most ``max_files`` files per batch."""
        options = {"maxFilesPerTrigger": max_files} if max_files else {}
        reader = _small_files_session(self.spark).readStream.options(**options)
        return reader.text(self.landing, recursiveFileLookup=True)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return with_file_metadata(lines)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(number_lines(batch_df, self.landing, ordered_ids=False))
        reports, rejected_lines = parse_deliveries(
            lines, origin=("file_name", "line_no")
        )
        file_names = lines.filter(F.col("line_no") == 1).select("file_name")
        run_concurrently(
            self.spark,
            lambda: self.reports.append(
                reports, batch_id, refused=rejected_lines.drop("line_id")
            ),
            lambda: self.files.append(file_names, batch_id),
        )

    def result(self) -> DataFrame:
        """Return loaded and rejected row counts, location count and date range for each file."""
        if not (self.files.exists() and self.reports.exists()):
            return create_small_dataframe(self.spark, [], _RESULT_SCHEMA)
        combined = self.files.read()
        for lines in (
            self.reports.read(),
            self.reports.quarantine.read().drop("line_no"),
        ):
            combined = combined.unionByName(lines, allowMissingColumns=True)
        return combined.groupBy("file_name").agg(
            F.count("line_no").alias("loaded_rows"),
            F.count("reason").alias("rejected_rows"),
            F.count_distinct("location").alias("locations"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )


def _small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session with defaults tuned for small files; the caller's settings take precedence.

    By default Spark lists each file in a batch in a separate task and estimates a 4 MB open cost
    per file, so every 32 input files add another read task and another output file.
    """
    listing_parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (defaults | spark.conf.getAll).items():
        if inherited_conf.get(key) != value and (
            key not in inherited_conf or session.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    return session
