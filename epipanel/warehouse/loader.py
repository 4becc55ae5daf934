"""Write the warehouse tables, validate their keys and register them in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.errors import EpipanelError, KeyViolationError, UnsafeWriteError
from epipanel.functions.csv_text import DEFAULT_PARSE_OPTIONS, ParseOptions
from epipanel.operators.projection import all_not_null
from epipanel.session import (
    run_concurrently,
    create_small_dataframe,
    partition_count_for_rows,
)
from epipanel.sources.inputs import Source, open_rows
from epipanel.sources.store import StoredTable
from epipanel.warehouse import rows
from epipanel.warehouse.schema import (
    CASE_FACTS,
    DAILY_DOSES,
    FLAT_TABLE,
    LOCATION,
    STAR_TABLES,
    TESTING_FACTS,
    UNVACCINATED_FACTS,
    VACCINATION_FACTS,
    TableSpec,
    find_type_violations,
)


class Warehouse:
    """Star schema tables stored in a folder and, if ``database`` is set, registered in the catalog.

    A load becomes visible only after its keys are validated, and overwrites the previous load. For
    each table, ``<name>_quarantine`` holds the rejected rows with a reason, and ``<name>_misfits``
    lists the values that were changed or dropped when cast to the declared types.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = folder
        self.database = database

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the stored table for ``spec``."""
        return StoredTable(self.spark, f"{self.folder}/{spec.name}")

    def load_locations(self, indicators: DataFrame) -> DataFrame:
        """Load the location dimension, with one row per ISO code."""
        return self._load(LOCATION, rows.classify_locations(indicators), None)

    def load_indicator_facts(
        self, spec: TableSpec, indicators: DataFrame, locations: DataFrame
    ) -> DataFrame:
        """Load the case or testing facts, which share their source with the location dimension."""
        return self._load(
            spec, rows.classify_daily_reports(indicators, [spec]), locations
        )

    def load_vaccination_facts(
        self, vaccinations: DataFrame, indicators: DataFrame, locations: DataFrame
    ) -> DataFrame:
        """Load the vaccination facts for the ISO codes in ``locations``."""
        dose_source, case_source = run_concurrently(
            self.spark,
            lambda: rows.classify_daily_reports(
                vaccinations, [VACCINATION_FACTS], locations
            ),
            lambda: rows.classify_daily_reports(indicators, [DAILY_DOSES]),
        )
        return self._load_vaccinated(dose_source, case_source, locations)

    def load_unvaccinated_facts(
        self, vaccinations: DataFrame, locations: DataFrame
    ) -> DataFrame:
        """Load the daily unvaccinated counts for the ISO codes in ``locations``."""
        dose_source = rows.classify_daily_reports(
            vaccinations, [VACCINATION_FACTS], locations
        )
        return self._load_unvaccinated(dose_source, locations)

    def load_all(self, vaccinations: DataFrame, indicators: DataFrame) -> None:
        """Load the locations, then the four fact tables, classifying each daily source once."""

        def load_locations_and_classify_doses() -> (
            tuple[DataFrame, rows.ClassifiedSource]
        ):
            locations = self.load_locations(indicators)
            return locations, rows.classify_daily_reports(
                vaccinations, [VACCINATION_FACTS], locations
            )

        (locations, dose_source), case_source = run_concurrently(
            self.spark,
            load_locations_and_classify_doses,
            lambda: rows.classify_daily_reports(
                indicators, [CASE_FACTS, TESTING_FACTS, DAILY_DOSES]
            ),
        )
        run_concurrently(
            self.spark,
            lambda: self._load(CASE_FACTS, case_source, locations),
            lambda: self._load(TESTING_FACTS, case_source, locations),
            lambda: self._load_vaccinated(dose_source, case_source, locations),
            lambda: self._load_unvaccinated(dose_source, locations),
        )

    def audit(self) -> DataFrame:
        """Return source row counts by load status for each loaded table."""
        audits = {spec.name: self.table(spec).notes() for spec in STAR_TABLES}
        counts = [
            (name, *map(audit.get, rows.AUDITED))
            for name, audit in audits.items()
            if audit
        ]
        schema = ", ".join(
            ["table_name string", *(f"{name} bigint" for name in rows.AUDITED)]
        )
        return create_small_dataframe(self.spark, counts, schema)

    def _load_vaccinated(
        self,
        dose_source: rows.ClassifiedSource,
        case_source: rows.ClassifiedSource,
        locations: DataFrame,
    ) -> DataFrame:
        facts = rows.build_vaccination_facts(dose_source, case_source)
        return self._load(VACCINATION_FACTS, dose_source, locations, facts)

    def _load_unvaccinated(
        self, dose_source: rows.ClassifiedSource, locations: DataFrame
    ) -> DataFrame:
        facts = rows.build_unvaccinated_facts(
            dose_source.accepted(VACCINATION_FACTS), locations
        )
        return self._load(UNVACCINATED_FACTS, dose_source, locations, facts)

    def _load(
        self,
        spec: TableSpec,
        source: rows.ClassifiedSource,
        locations: DataFrame | None,
        df: DataFrame | None = None,
    ) -> DataFrame:
        table = self.table(spec)
        audit = source.audit
        rejected = source.refused(spec)
        df = rows.complete(source.accepted(spec) if df is None else df, spec)

        def verify(written: DataFrame) -> None:
            if (count := verify_keys(written, spec, locations)) != audit["loaded_rows"]:
                raise EpipanelError(
                    f"{spec.name} was not published; it has {count} rows: {audit}"
                )

        run_concurrently(
            self.spark,
            lambda: table.replace(df, refused=rejected, verify=verify, notes=audit),
            lambda: table.beside("misfits").replace(
                find_type_violations(source.suspects, spec.columns)
            ),
        )
        if self.database:
            register_table(table, spec, f"{self.database}.{spec.name}")
        return table.read()


def publish_star_schema(
    spark: SparkSession,
    vaccinations: Source,
    indicators: Source,
    output: str,
    database: str,
    conventions: ParseOptions = DEFAULT_PARSE_OPTIONS,
) -> DataFrame:
    """Load all five tables into a catalog database and return the audit counts.

    Each table is fully overwritten, so an interrupted run is safe to retry.
    """
    reports = [
        open_rows(spark, raw, conventions=conventions)
        for raw in (vaccinations, indicators)
    ]
    create_database(spark, database, output)
    warehouse = Warehouse(spark, output, database)
    warehouse.load_all(*reports)
    return warehouse.audit()


def publish_flat_table(
    spark: SparkSession, analysis: Source, output: str, name: str
) -> StoredTable:
    """Publish an analysis table as the typed catalog table ``name``, replacing any earlier load."""
    flat_df = rows.build_flat_table(open_rows(spark, analysis, position=None))
    table = StoredTable(spark, output).replace_sifted(flat_df, "refused")
    register_table(table, FLAT_TABLE, name)
    return table


def verify_keys(df: DataFrame, spec: TableSpec, locations: DataFrame | None) -> int:
    """Check that keys are non-null, unique and in ``locations``, if given; return the row count."""
    by_code = df.repartition(
        partition_count_for_rows(df.sparkSession, df.count()), "iso_code"
    )
    key_counts = by_code.groupBy(*spec.key).agg(F.count("*").alias("rows"))
    violation = F.when(~all_not_null(spec.key), "null_key").when(
        F.col("rows") > 1, "repeated_key"
    )
    example = F.when(violation.isNotNull(), F.concat_ws(" ", violation, *spec.key))
    aggregations = F.sum("rows").alias("rows"), F.min(example).alias("example")
    code_stats = key_counts.groupBy("iso_code").agg(*aggregations)
    if locations is not None:
        known_codes = locations.select("iso_code", F.lit(True).alias("known"))
        orphan_example = F.when(
            F.isnull("known"), F.concat_ws(" ", F.lit(rows.UNKNOWN_CODE), "iso_code")
        )
        code_stats = code_stats.join(known_codes, "iso_code", "left")
        code_stats = code_stats.withColumn(
            "example", F.coalesce("example", orphan_example)
        )
    count, first_violation = code_stats.agg(
        F.zeroifnull(F.sum("rows")), F.min("example")
    ).first()
    if first_violation:
        raise KeyViolationError(
            f"{spec.name} was not published; it breaks its keys: {first_violation}"
        )
    return count


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a catalog database at ``folder`` if it does not exist."""
    location = _quote_sql_string(StoredTable(spark, folder).path)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER({_quote_sql_string(name)}) LOCATION {location}"
    )


def register_table(table: StoredTable, spec: TableSpec, name: str) -> None:
    """Point catalog table ``name`` at the current files, creating it from ``spec`` if needed."""
    spark, (folder,) = table.spark, table.folders()
    identifier = f"IDENTIFIER({_quote_sql_string(name)})"
    location = _quote_sql_string(folder)
    if not spark.catalog.tableExists(name):
        columns = spec.column_definitions()
        spark.sql(
            f"CREATE TABLE {identifier} ({columns}) USING parquet LOCATION {location}"
        )
    elif spark.table(name).columns == list(spec.columns):
        spark.sql(f"ALTER TABLE {identifier} SET LOCATION {location}")
        spark.catalog.refreshTable(name)
    else:
        raise UnsafeWriteError(
            f"the catalog already has a table {name} with other columns"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
