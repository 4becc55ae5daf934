"""Run the four pipeline stages in order and resume interrupted runs."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.errors import UnsafeWriteError
from epipanel.functions.csv_text import DEFAULT_PARSE_OPTIONS, ParseOptions
from epipanel.operators.projection import union_with_label
from epipanel.plans import jobs
from epipanel.sources.files import Folder
from epipanel.sources.inputs import Source, fingerprint
from epipanel.sources.store import StoredTable

CLEANED_STAGE = "clean_vaccination_series"
ENRICHED_STAGE = "attach_population"
CASES_STAGE = "combine_case_matrices"
ANALYSIS_STAGE = "staged_analysis_table"
STAGES = (CLEANED_STAGE, ENRICHED_STAGE, CASES_STAGE, ANALYSIS_STAGE)


@dataclass(frozen=True)
class StageResult:
    """A stage's output table and whether it was reused from an earlier attempt."""

    table: StoredTable
    reused: bool


def run_stages(
    spark: SparkSession,
    vaccinations: Source,
    indicators: Source,
    new_cases: Source,
    total_cases: Source,
    output: str,
    file_format: str = "parquet",
    until: str = ANALYSIS_STAGE,
    conventions: ParseOptions = DEFAULT_PARSE_OPTIONS,
) -> dict[str, StageResult]:
    """Run the four stages, each writing to a subdirectory of ``output``, skipping completed ones.

    Downstream stages read the stored upstream outputs, and a stage is complete only once its
    output is committed, so calling this again after a failure resumes the run.
    ``until`` names the last stage to run. New inputs need a new ``output`` directory: reusing a
    stage raises ``UnsafeWriteError`` if its inputs have changed, but not if they were only deleted.
    """
    if until not in STAGES:
        raise ValueError(f"unknown stage {until!r}; the stages are {', '.join(STAGES)}")
    paths = {name: f"{output}/{name}" for name in STAGES}
    stage_jobs = {
        CLEANED_STAGE: (jobs.clean_vaccinations, [vaccinations]),
        ENRICHED_STAGE: (jobs.enrich_vaccinations, [paths[CLEANED_STAGE], indicators]),
        CASES_STAGE: (jobs.combine_case_files, [new_cases, total_cases]),
        ANALYSIS_STAGE: (
            jobs.build_staged_table,
            [paths[ENRICHED_STAGE], paths[CASES_STAGE]],
        ),
    }
    results = {}
    for name in STAGES[: STAGES.index(until) + 1]:
        table = StoredTable(spark, paths[name])
        results[name] = StageResult(table, reused=table.exists())
        job, inputs = stage_jobs[name]
        raw_inputs = [
            src
            for src in inputs
            if not (isinstance(src, str) and src in paths.values())
        ]
        manifest = [
            json.dumps(vars(conventions)),
            *(fingerprint(spark, src) for src in raw_inputs),
        ]
        manifest_dir = Folder(spark, f"{output}/_inputs/{name}")
        if results[name].reused:
            _require_same_inputs_and_settings(manifest_dir, manifest, table)
        else:
            manifest_dir.create_text(
                f"{len(manifest_dir.names()):06d}.json", json.dumps(manifest)
            )
            job(spark, *inputs, paths[name], file_format, conventions=conventions)
    return results


def _require_same_inputs_and_settings(
    manifest_dir: Folder, manifest: list[str | None], table: StoredTable
) -> None:
    """Raise if the inputs or settings differ from the last attempt, which completed the stage."""
    latest_file = manifest_dir.last_match("*.json")
    recorded = (
        json.loads(manifest_dir.read_text(latest_file))
        if latest_file
        else [None] * len(manifest)
    )
    if any(new not in (None, old) for new, old in zip(manifest, recorded, strict=True)):
        raise UnsafeWriteError(
            f"{table.path} was made from other inputs; choose a new output"
        )


def describe_run(results: dict[str, StageResult]) -> DataFrame:
    """Return one row per stage with its output counts, date range and whether it was reused."""
    summaries = {
        name: result.table.read().agg(
            F.count("*").alias("row_count"),
            F.count_distinct("location").alias("locations"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.lit(result.reused).alias("reused"),
        )
        for name, result in results.items()
    }
    return union_with_label(summaries, "stage")
