"""Resumable end-to-end pipeline from source files to exported marts."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults
from ebbtide.errors import DataError
from ebbtide.jobs import cleaning, derived, marts, metrics, scoring, staging
from ebbtide.jobs.reporting import log
from ebbtide.ml.model import ModelSettings
from ebbtide.operators.frames import union_by_name, sum_or_zero
from ebbtide.schemas import MART_SCHEMAS
from ebbtide.sources.filesystem import FileSystem
from ebbtide.warehouse import Warehouse

# Pipeline stages in execution order, mapped to their outputs.
STAGE_OUTPUTS = {
    "load": tuple(defaults.SOURCE_FILES),
    "clean": ("customers", "transactions"),
    "metrics": ("business_metrics",),
    "features": ("customer_features",),
    "train": ("customer_risk_scores",),
    "marts": tuple(MART_SCHEMAS),
}

# The number of bands depends on the model, so these marts report customer counts, not row counts.
_CUSTOMER_COUNT_COLUMNS = {
    "risk_distribution": "customers",
    "revenue_at_risk": "active_customers",
}


@dataclass(frozen=True)
class RefreshResult:
    """Control counts for the completed stages and the error that stopped the run, if any."""

    control_counts: DataFrame
    failure: DataError | None


def _fingerprint_sources(warehouse: Warehouse, source_dir: str) -> dict[str, str]:
    fs = FileSystem(warehouse.spark, source_dir)
    paths = [
        f"{source_dir}/{name}"
        for names in defaults.SOURCE_FILES.values()
        for name in names
    ]
    return {path: fs.fingerprint(path) for path in paths if fs.exists(path)}


def _compute_control_counts(
    warehouse: Warehouse, export_dir: str, completed_stages: list[str]
) -> DataFrame:
    spark = warehouse.spark
    if not completed_stages:
        return spark.createDataFrame(
            [], "stage_no int, output_name string, control_count bigint"
        )
    exported_marts = (
        marts.import_marts(spark, export_dir) if "marts" in completed_stages else {}
    )

    def count_output(stage_no: int, name: str) -> DataFrame:
        output_df = (
            exported_marts[name] if name in exported_marts else warehouse.read(name)
        )
        count_expr = (
            sum_or_zero(_CUSTOMER_COUNT_COLUMNS[name])
            if name in _CUSTOMER_COUNT_COLUMNS
            else F.count("*")
        )
        return output_df.agg(
            F.lit(stage_no).alias("stage_no"),
            F.lit(name).alias("output_name"),
            count_expr.alias("control_count"),
        )

    return union_by_name(
        count_output(stage_no, name)
        for stage_no, stage in enumerate(completed_stages, 1)
        for name in STAGE_OUTPUTS[stage]
    )


def full_refresh(
    warehouse: Warehouse,
    source_dir: str,
    export_dir: str,
    cutoff: date = defaults.CUTOFF,
    settings: ModelSettings = ModelSettings(),
) -> RefreshResult:
    """Run the six stages in order, each reading the persisted outputs of upstream stages.

    A ``DataError`` in any stage stops the run. If the previous run stopped early for any reason
    and the source files and arguments are unchanged, its completed stages are skipped.
    """
    stages: dict[str, Callable[[], object]] = {
        "load": lambda: staging.load_staging(warehouse, source_dir),
        "clean": lambda: cleaning.clean_or_fail(warehouse),
        "metrics": lambda: metrics.snapshot_metrics(warehouse, [cutoff]),
        "features": lambda: derived.update_features(warehouse, cutoff, rebuild=True),
        "train": lambda: scoring.train_and_score(warehouse, settings),
        "marts": lambda: marts.build_and_export(warehouse, export_dir, cutoff),
    }
    run_inputs = [
        _fingerprint_sources(warehouse, source_dir),
        export_dir,
        str(cutoff),
        str(settings),
    ]
    progress = warehouse.folder("refresh_progress")
    last_run = progress.notes()
    can_resume = last_run.get("request") == run_inputs and len(
        last_run["finished"]
    ) < len(stages)
    completed_stages = list(last_run["finished"]) if can_resume else []
    progress.record({"request": run_inputs, "finished": completed_stages})

    failure = None
    for stage_name in list(stages)[len(completed_stages) :]:
        log.info("stage %s: starting", stage_name)
        try:
            stages[stage_name]()
        except DataError as error:
            log.error("stage %s: %s", stage_name, error)
            failure = error
            break
        completed_stages.append(stage_name)
        progress.record({"request": run_inputs, "finished": completed_stages})
    return RefreshResult(
        _compute_control_counts(warehouse, export_dir, completed_stages), failure
    )
