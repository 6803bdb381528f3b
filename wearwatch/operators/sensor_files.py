"""Parse whole flight files into readings, per-file sums and daily means.

Each file is parsed in the task that reads it, so no operator here shuffles file contents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    first,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    struct,
    try_divide,
    unhex,
    when,
)

from wearwatch.domain import AIRCRAFT_DAY
from wearwatch.functions import flight_files as fmt
from wearwatch.functions.dates import parse_reading_time
from wearwatch.functions.evaluation import pushdown_barrier
from wearwatch.functions.numbers import (
    is_finite,
    null_to_zero,
    parse_decimal,
    array_sum,
)
from wearwatch.operators.skew import SLICE_COLUMN, with_range_slices
from wearwatch.sources.scratch import checkpoint_rows


def parse_file_names(files: DataFrame) -> DataFrame:
    """Add ``file_name`` and parse it into day, route, flight number and aircraft, all null if it is malformed.

    The other operators in this module expect this output as their input.
    """
    file_name = col("file_name")
    with_name = files.withColumn("file_name", fmt.file_name("path"))
    with_day = with_name.select("*", pushdown_barrier(day=fmt.flight_day(file_name)))
    return with_day.withColumns(
        {
            part: when(_has_valid_name(), file_name.substr(*span))
            for part, span in fmt.NAME_PARTS.items()
        }
    )


def summarize_files(files: DataFrame, drop_tail: bool = True) -> DataFrame:
    """Replace each file's content with the number of ``readings`` in its body and their ``value_sum``.

    Only finite values are counted. If ``drop_tail`` is False, the body also includes the final reading.
    """
    return _with_sums(files, drop_tail).drop("content")


def inspect_files(files: DataFrame, drop_tail: bool = True) -> DataFrame:
    """Return a compact row per file: its key and sums as in `summarize_files`, ``final_newline`` and ``bad_lines``.

    Line-by-line validation runs only on files with fewer valid readings than body lines.
    """
    has_final_newline = col("content").endswith("\n")
    tail_size = fmt.TAIL_LINES if drop_tail else has_final_newline.cast("int")
    body_size = size("pieces") - 1 - tail_size
    invalid_lines = fmt.find_invalid_lines(
        F.slice("pieces", fmt.FIRST_BODY_LINE, body_size)
    )
    with_lines = _with_sums(files, drop_tail).withColumn(
        "pieces", fmt.split_lines("content")
    )
    return with_lines.select(
        "path",
        "modified_at",
        *AIRCRAFT_DAY,
        "readings",
        "value_sum",
        has_final_newline.alias("final_newline"),
        when(col("readings") < body_size, invalid_lines)
        .otherwise(array())
        .alias("bad_lines"),
    )


def flight_means(summaries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the reading count, sum, mean and ``passthrough_cols`` for each validly named file that has readings."""
    sums = pushdown_barrier(readings=col("readings"), value_sum=col("value_sum"))
    flights = (
        summaries.where(_has_valid_name())
        .select("path", *AIRCRAFT_DAY, *passthrough_cols, sums)
        .where(col("readings") > 0)
    )
    return flights.withColumn("value_mean", col("value_sum") / col("readings"))


def compute_daily_sums(summaries: DataFrame) -> DataFrame:
    """Compute file count, reading count and value sum per aircraft-day, as mergeable partial aggregates for means."""
    return (
        flight_means(summaries)
        .groupBy(*AIRCRAFT_DAY)
        .agg(
            count("*").alias("files"),
            F.sum("readings").alias("readings"),
            F.sum("value_sum").alias("value_sum"),
        )
    )


def sums_to_means(sums: DataFrame) -> DataFrame:
    """Replace ``value_sum`` with ``sensor_avg``, weighting all readings equally."""
    return sums.withColumn("sensor_avg", col("value_sum") / col("readings")).drop(
        "value_sum"
    )


def daily_means(files: DataFrame, drop_tail: bool = True) -> DataFrame:
    """Compute the mean sensor value per aircraft and flight day, with file and reading counts."""
    return sums_to_means(compute_daily_sums(summarize_files(files, drop_tail)))


def audit_files(inspected: DataFrame) -> DataFrame:
    """Return each file's status (bad_name, too_short, bad_values or ok) and its valid and invalid line counts."""
    return inspected.select(
        "path",
        _file_rejection_reason()
        .when(size("bad_lines") > 0, "bad_values")
        .otherwise("ok")
        .alias("status"),
        col("readings").alias("good_lines"),
        size("bad_lines").cast("bigint").alias("bad_lines"),
        get("bad_lines", 0)["line_no"].alias("first_bad_line"),
        "final_newline",
    )


def get_rejected_records(inspected: DataFrame) -> DataFrame:
    """Return the files and lines excluded from the means, with a reason. ``line_no`` is null for whole files."""
    file_rejection = array(struct(lit(None).alias("line_no"), lit(None).alias("line")))
    rejections = when(_file_rejection_reason().isNotNull(), file_rejection).otherwise(
        col("bad_lines")
    )
    rejected = inspected.select("*", inline(rejections))
    reason = _file_rejection_reason().otherwise(fmt.line_error_reason(col("line")))
    return rejected.select(
        "path", "modified_at", "line_no", "line", reason.alias("reason")
    )


def readings(files: DataFrame) -> DataFrame:
    """Parse each line with a finite value into a typed row. ``kept`` flags the rows included in the means."""
    with_lines = files.where(_has_valid_name()).select(
        "path", *AIRCRAFT_DAY, pushdown_barrier(pieces=fmt.split_lines("content"))
    )
    lines = with_lines.withColumn("last_kept", size("pieces") - fmt.TAIL_LINES).select(
        "*", posexplode("pieces").alias("position", "line")
    )
    line_no = col("position") + 1
    body = lines.where(line_no >= fmt.FIRST_BODY_LINE).withColumn(
        "fields", fmt.split_fields(col("line"))
    )
    time, series, value = (
        get("fields", field)
        for field in (fmt.TIME_FIELD, fmt.SERIES_FIELD, fmt.VALUE_FIELD)
    )
    valid_readings = body.select(
        "*", pushdown_barrier(value=parse_decimal(value))
    ).where(is_finite(col("value")))
    return valid_readings.select(
        "path",
        line_no.alias("line_no"),
        *AIRCRAFT_DAY,
        parse_reading_time(time).alias("ts"),
        series.alias("series"),
        "value",
        (line_no <= col("last_kept")).alias("kept"),
    )


def build_file_catalog(files: DataFrame) -> DataFrame:
    """Catalog each file's parsed name, delivery number for that name, and whether it matches the first delivery.

    Contents are compared by SHA-256. Deliveries are numbered per range slice to handle skew, because a stuck
    recorder may redeliver the same name indefinitely. Only a slice's last name can span later slices, so the
    offsets carried between slices take just a row or two per slice.
    """
    digests = files.select(
        "file_name", "modified_at", "path", unhex(sha2("content", 256)).alias("digest")
    )
    sliced = with_range_slices(
        checkpoint_rows(digests), "file_name", "modified_at", "path"
    )
    boundary_names = (
        sliced.groupBy(SLICE_COLUMN)
        .agg(F.max("file_name").alias("file_name"))
        .drop(SLICE_COLUMN)
    )
    cumulative_window = Window.partitionBy("file_name").orderBy(SLICE_COLUMN)
    slice_offsets = (
        sliced.join(broadcast(boundary_names), "file_name", "left_semi")
        .groupBy("file_name", SLICE_COLUMN)
        .agg(
            count("*").alias("deliveries"),
            F.min(struct("modified_at", "path", "digest")).alias("earliest"),
        )
        .select(
            "file_name",
            SLICE_COLUMN,
            (F.sum("deliveries").over(cumulative_window) - col("deliveries")).alias(
                "delivered_before"
            ),
            first("earliest.digest").over(cumulative_window).alias("first_digest"),
        )
    )
    slice_window = Window.partitionBy("file_name", SLICE_COLUMN).orderBy(
        "modified_at", "path"
    )
    numbered = sliced.join(
        slice_offsets, ["file_name", SLICE_COLUMN], "left"
    ).withColumns(
        {
            "delivery_no": (
                null_to_zero("delivered_before") + row_number().over(slice_window)
            ).cast("int"),
            "first_digest": coalesce(
                "first_digest", first("digest").over(slice_window)
            ),
        }
    )
    return parse_file_names(numbered).select(
        "path",
        "file_name",
        _has_valid_name().alias("well_formed"),
        "day",
        *fmt.NAME_PARTS,
        "delivery_no",
        when(col("delivery_no") > 1, col("digest") == col("first_digest")).alias(
            "same_content"
        ),
    )


def compute_mean_variants(files: DataFrame) -> DataFrame:
    """Compute the daily mean and three variants: mean of file means, with final readings, and latest deliveries only."""
    body, tail = map(fmt.finite_values, fmt.split_before_tail(col("content")))
    parsed = files.where(_has_valid_name()).withColumns({"kept": body, "tail": tail})
    sums = {
        "kept_sum": array_sum("kept"),
        "kept_count": size("kept"),
        "whole_sum": array_sum(concat("kept", "tail")),
        "whole_count": size("kept") + size("tail"),
    }
    file_mean = try_divide("kept_sum", "kept_count")
    totals_by_name = (
        parsed.withColumns(sums)
        .groupBy(*AIRCRAFT_DAY, "file_name")
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            F.sum(file_mean).alias("means_sum"),
            count(file_mean).alias("means_count"),
            F.max(struct("modified_at", "path", "kept_sum", "kept_count")).alias(
                "latest"
            ),
        )
    )

    def pooled_mean(prefix: str) -> Column:
        return try_divide(F.sum(f"{prefix}_sum"), F.sum(f"{prefix}_count"))

    daily_variants = totals_by_name.groupBy(*AIRCRAFT_DAY).agg(
        pooled_mean("kept").alias("sensor_avg"),
        pooled_mean("means").alias("mean_of_files"),
        pooled_mean("whole").alias("mean_with_tail"),
        pooled_mean("latest.kept").alias("mean_last_delivery"),
    )
    return daily_variants.where(col("sensor_avg").isNotNull())


def _with_sums(files: DataFrame, drop_tail: bool) -> DataFrame:
    content = col("content")
    values = fmt.finite_values(
        fmt.split_before_tail(content)[0] if drop_tail else content
    )
    sums = {"readings": size("values").cast("bigint"), "value_sum": array_sum("values")}
    return files.withColumn("values", values).withColumns(sums).drop("values")


def _has_valid_name() -> Column:
    return col("day").isNotNull()


def _file_rejection_reason() -> Column:
    """Return the reason an inspected file is rejected entirely, as a ``when`` chain that callers can extend."""
    return when(~_has_valid_name(), "bad_name").when(
        col("readings") + size("bad_lines") == 0, "too_short"
    )
