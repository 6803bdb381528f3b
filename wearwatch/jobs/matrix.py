"""Jobs that build the feature table and the labelled matrix from the three fleet sources."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, lit

from wearwatch.domain import AIRCRAFT_DAY, DEFAULT_RULE, LabelRule
from wearwatch.functions.dates import truncate_to_month
from wearwatch.functions.flight_files import file_name, flight_day
from wearwatch.operators import events, matrix, sensor_files, utilization
from wearwatch.session import in_parallel
from wearwatch.sources.matrix_csv import write_matrix_csv
from wearwatch.sources.outputs import write_quarantine, write_table
from wearwatch.sources.scratch import cached
from wearwatch.sources.store import Store, StoredTable
from wearwatch.sources.tables import (
    INTERRUPTIONS,
    SENSOR_FILES,
    UTILIZATION,
    FleetSources,
    snapshot,
)

MATRIX = StoredTable(
    "matrix",
    "aircraft string, day date, fh double, fc int, dm int, sensor_avg double, label string",
    keys=AIRCRAFT_DAY,
)


@dataclass(frozen=True)
class MatrixOptions:
    """Options for building the matrix.

    By default, the last reading of each file is dropped and a row is repeated for every event that follows it.
    ``distinct`` deduplicates the rows, which prevents duplicates from leaking across a train/test split.
    """

    rule: LabelRule = DEFAULT_RULE
    drop_tail: bool = True
    distinct: bool = False


DEFAULT_OPTIONS = MatrixOptions()


def build_features(
    spark: SparkSession, sources: FleetSources, output: str
) -> DataFrame:
    """Write the unlabelled feature table, keyed by aircraft and day, to ``output``."""
    files_df = sensor_files.parse_file_names(
        SENSOR_FILES.read(spark, sources.sensor_files)
    )
    usage_df = utilization.get_valid_rows(UTILIZATION.read(spark, sources.utilization))
    return write_table(
        matrix.build_feature_rows(usage_df, sensor_files.daily_means(files_df)), output
    )


def build_labelled_rows(
    spark: SparkSession, sources: FleetSources, options: MatrixOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the labelled matrix as a lazy DataFrame. Nothing is written or quarantined."""
    files_df = sensor_files.parse_file_names(
        SENSOR_FILES.read(spark, sources.sensor_files)
    )
    usage_df = utilization.get_valid_rows(UTILIZATION.read(spark, sources.utilization))
    means_df = sensor_files.daily_means(files_df, options.drop_tail)
    return _label_features(
        means_df,
        usage_df,
        _read_monitored_interruptions(spark, sources, options.rule),
        options,
    )


def build_matrix(
    spark: SparkSession,
    sources: FleetSources,
    output: str,
    options: MatrixOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the labelled matrix, replacing any previous output.

    Writes ``output/table`` (Parquet, with aircraft and day), ``output/csv`` (the exchange format),
    ``output/daily_means`` (reused by scoring) and one table per source under ``output/quarantine``. The
    sensor files are read and parsed once for all outputs.
    """
    files_df = sensor_files.parse_file_names(
        SENSOR_FILES.read(spark, sources.sensor_files)
    )
    raw_usage_df = snapshot(
        UTILIZATION.read(spark, sources.utilization), sources.utilization
    )
    interruptions_df = _read_monitored_interruptions(spark, sources, options.rule)
    with cached(
        sensor_files.inspect_files(files_df, options.drop_tail)
    ) as inspected_df:
        means_df = sensor_files.sums_to_means(
            sensor_files.compute_daily_sums(inspected_df)
        )
        saved_means_df, *_ = in_parallel(
            spark,
            lambda: write_table(
                means_df, f"{output}/daily_means", drop_tail=options.drop_tail
            ),
            lambda: write_quarantine(
                utilization.rejected(raw_usage_df), f"{output}/quarantine/utilization"
            ),
            lambda: write_quarantine(
                events.get_rejected_events(interruptions_df, options.rule),
                f"{output}/quarantine/interruptions",
            ),
        )
        matrix_df, _ = in_parallel(
            spark,
            lambda: write_table(
                _label_features(
                    saved_means_df,
                    utilization.get_valid_rows(raw_usage_df),
                    interruptions_df,
                    options,
                ),
                f"{output}/table",
            ),
            lambda: write_quarantine(
                sensor_files.get_rejected_records(inspected_df),
                f"{output}/quarantine/sensor_files",
            ),
        )
    write_matrix_csv(matrix_df, f"{output}/csv", options.drop_tail)
    return matrix_df


def backfill_matrix(
    spark: SparkSession,
    sources: FleetSources,
    location: str,
    first: date = date.min,
    last: date = date.max,
    *,
    rewrite: bool = False,
    months_per_pass: int = 12,
    options: MatrixOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Backfill the matrix in monthly partitions, from the month of ``first`` through the month of ``last``.

    Months are marked complete in the same commit as their rows. A restart skips completed months unless
    ``rewrite`` is set. Each pass reads the sources once and parses only the files for its months, so smaller
    passes lose less work on failure and larger passes read less data overall.
    """
    store = Store(spark, location, period="month").opened_for(
        "backfill", **asdict(options)
    )
    files_df = SENSOR_FILES.read(spark, sources.sensor_files)
    usage_df = utilization.get_valid_rows(UTILIZATION.read(spark, sources.utilization))
    interruptions_df = _read_monitored_interruptions(spark, sources, options.rule)

    finished_months = set(store.notes.get("finished_months", []))
    usage_months = set(store.periods_of(usage_df))
    candidate_months = (
        usage_months | finished_months if rewrite else usage_months - finished_months
    )
    pending_months = sorted(
        m
        for m in candidate_months
        if first.replace(day=1).isoformat() <= m <= last.isoformat()
    )
    for months in batched(pending_months, months_per_pass):
        batch_files_df = sensor_files.parse_file_names(
            files_df.where(_in_months(flight_day(file_name("path")), months))
        )
        means_df = sensor_files.daily_means(batch_files_df, options.drop_tail)
        store.replace(
            MATRIX,
            _label_features(
                means_df,
                usage_df.where(_in_months(col("day"), months)),
                interruptions_df,
                options,
            ),
            months,
        )
        finished_months.update(months)
        store.notes["finished_months"] = sorted(finished_months)
        store.commit()
    return store.read(MATRIX)


def _read_monitored_interruptions(
    spark: SparkSession, sources: FleetSources, rule: LabelRule
) -> DataFrame:
    return snapshot(
        events.filter_monitored_interruptions(
            INTERRUPTIONS.read(spark, sources.interruptions), rule
        ),
        sources.interruptions,
    )


def _in_months(day: Column, months: Sequence[str]) -> Column:
    """Match days in the sorted ``months``. The range allows predicate pushdown; ``isin`` skips finished months."""
    month_starts = [lit(month).cast("date") for month in months]
    return truncate_to_month(day).isin(*month_starts) & day.between(
        month_starts[0], last_day(month_starts[-1])
    )


def _label_features(
    means_df: DataFrame,
    usage_df: DataFrame,
    interruptions_df: DataFrame,
    options: MatrixOptions,
) -> DataFrame:
    events_df = events.get_maintenance_events(interruptions_df, options.rule)
    if options.distinct:
        return matrix.build_distinct_matrix(
            usage_df,
            means_df,
            events.label_window(events_df, options.rule.horizon_days),
        )
    return matrix.build_labelled_matrix(
        usage_df, means_df, events_df, options.rule.horizon_days
    )
