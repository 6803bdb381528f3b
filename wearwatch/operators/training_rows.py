"""Prepare model input from an all-string matrix: type parsing, label indexing and train/test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    desc,
    get,
    lit,
    md5,
    pmod,
    rand,
    struct,
    when,
    xxhash64,
)

from wearwatch.domain import CLASSES, FEATURES, SEED, TEST_FRACTION
from wearwatch.functions.evaluation import pushdown_barrier
from wearwatch.functions.labels import indexed_label
from wearwatch.functions.numbers import finite_or_null, parse_decimal, parse_whole
from wearwatch.operators.skew import with_running_totals

TRAIN, TEST = "train", "test"

_HASH_RANGE = 2**32
_HASH_BUCKETS, _TRAIN_BUCKETS = 10, 7


def validate_rows(raw_df: DataFrame) -> DataFrame:
    """Parse each row into the training types, with null for any feature that is not a valid number.

    An invalid row also gets a ``reason``, its first failed check, and keeps its raw values in ``as_read``.
    `with_usable_flag`, `filter_usable_rows` and `get_rejected_rows` take this result, so they can share one pass.
    """
    parsed_features = pushdown_barrier(
        fh=parse_decimal(col("fh"), "float"),
        fc=parse_whole(col("fc")),
        dm=parse_whole(col("dm")),
        sensor_avg=parse_decimal(col("sensoravg"), "float"),
    )
    finite_features = {name: finite_or_null(col(name)) for name in ("fh", "sensor_avg")}
    parsed = raw_df.withColumn("as_read", struct(*raw_df.columns)).select(
        "row_id", parsed_features, "label", "as_read"
    )
    validated = parsed.withColumns(finite_features).withColumn(
        "reason", _rejection_reason()
    )
    return validated.withColumn("as_read", when(~_is_usable(), col("as_read")))


def with_usable_flag(rows: DataFrame) -> DataFrame:
    """Return all rows from `validate_rows` with a boolean ``usable`` column."""
    return rows.select("row_id", *FEATURES, "label", _is_usable().alias("usable"))


def filter_usable_rows(rows: DataFrame) -> DataFrame:
    """Return the rows from `validate_rows` that have all four features and one of the two valid labels."""
    return rows.where(_is_usable()).drop("as_read", "reason")


def get_rejected_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that failed `validate_rows`, with their raw values and rejection reason."""
    return rows.where(~_is_usable()).select("as_read.*", "reason")


def assemble_features(rows: DataFrame) -> DataFrame:
    """Convert each usable row to a dense ``features`` array and an indexed label."""
    features = array(*(col(name).cast("double") for name in FEATURES))
    return rows.select("row_id", features.alias("features"), indexed_label())


def build_label_index(matrix: DataFrame) -> DataFrame:
    """Index the labels in descending order and show the class a model would decode each index to.

    Unexpected labels can shift the two valid classes away from 0 and 1, which is why training uses fixed indices.
    """
    label_counts = (
        matrix.where(col("label").isNotNull())
        .groupBy("label")
        .agg(count("*").alias("row_count"))
    )
    ranked = with_running_totals(
        label_counts.withColumn("labels", lit(1)), [], [desc("label")], ["labels"]
    )
    index = (col("labels_upto") - 1).cast("int")
    decoded_label = get(lit(list(CLASSES)), index)
    return ranked.select(
        "label",
        index.alias("label_index"),
        "row_count",
        decoded_label.alias("read_back_as"),
        decoded_label.eqNullSafe(col("label")).alias("consistent"),
    )


def random_split(
    rows: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``part`` column that assigns each row to train or test by a seeded hash of ``row_id``.

    Unlike ``DataFrame.randomSplit``, this needs no sort, and the assignment is deterministic across
    repartitioning and task retries.
    """
    row_hash = pmod(xxhash64(lit(seed), "row_id"), lit(_HASH_RANGE))
    return rows.withColumn(
        "part", when(row_hash < int(test_share * _HASH_RANGE), TEST).otherwise(TRAIN)
    )


def positional_split(
    rows: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a train/test ``part`` column to rows without stable IDs, such as the lines of a CSV matrix.

    This matches ``DataFrame.randomSplit`` on the features and the label, but assigns both splits in one pass.
    The result depends on which rows share a partition, but not on their order within it.
    """
    ordered = rows.sortWithinPartitions(*FEATURES, "label")
    return ordered.withColumn(
        "part", when(rand(seed) < 1 - test_share, TRAIN).otherwise(TEST)
    )


def hash_split(rows: DataFrame) -> DataFrame:
    """Add ``bucket`` and ``part`` from the MD5 of ``aircraft|day``, so other tools can reproduce the split.

    All rows of an aircraft-day go to the same split, and the assignment is stable as data grows.
    """
    digest = md5(concat_ws("|", "aircraft", col("day").cast("string")))
    bucket = (conv(digest.substr(1, 8), 16, 10).cast("bigint") % _HASH_BUCKETS).cast(
        "int"
    )
    split = when(col("bucket") < _TRAIN_BUCKETS, TRAIN).otherwise(TEST)
    return rows.withColumn("bucket", bucket).withColumn("part", split)


def _is_usable() -> Column:
    return col("reason").isNull()


def _rejection_reason() -> Column:
    feature_errors = (when(col(name).isNull(), f"bad_{name}") for name in FEATURES)
    return coalesce(
        *feature_errors, when(col("label").isin(*CLASSES), None).otherwise("bad_label")
    )
