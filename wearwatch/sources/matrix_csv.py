"""CSV interchange format for training matrices."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, monotonically_increasing_id

from wearwatch.domain import MODEL_TYPES
from wearwatch.sources.outputs import resolve_current_folder, read_metadata, replacing

# Maps each CSV header field to its matrix column.
HEADER = {
    "FH": "fh",
    "FC": "fc",
    "DM": "dm",
    "SensorAVG": "sensor_avg",
    "Label": "label",
}


def write_matrix_csv(
    matrix_df: DataFrame, location: str, drop_tail: bool = True
) -> None:
    """Overwrite the CSV output at a location with the features and labels, excluding key columns.

    The ``drop_tail`` setting used for the sensor means is saved as metadata so training can pass it to the model.
    """
    with replacing(matrix_df.sparkSession, location, drop_tail=drop_tail) as output_dir:
        matrix_df.select(*HEADER.values()).toDF(*HEADER).write.csv(
            output_dir, header=True
        )


def read_matrix_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a trusted CSV matrix with the training schema. A header mismatch or malformed line fails the job."""
    schema = ", ".join(
        f"{field} {MODEL_TYPES.get(column, 'string')}"
        for field, column in HEADER.items()
    )
    return _read(spark, location, schema, mode="FAILFAST").toDF(*HEADER.values())


@dataclass(frozen=True)
class MatrixCsv:
    """An unvalidated CSV matrix source with the same columns as the archived matrix table."""

    location: str

    def drops_tail(self, spark: SparkSession) -> bool:
        """Return whether the sensor means exclude each file's last reading. Defaults to True if not in the metadata."""
        return read_metadata(spark, resolve_current_folder(spark, self.location)).get(
            "drop_tail", True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all fields as strings and add a position-based ``row_id`` that is stable across task retries.

        A line with the wrong number of fields is placed verbatim in ``label``, which makes the row invalid.
        """
        schema = ", ".join(f"{field} string" for field in [*HEADER, "malformed"])
        raw_df = _read(
            spark, self.location, schema, columnNameOfCorruptRecord="malformed"
        )
        labelled_df = raw_df.withColumn("Label", coalesce("malformed", "Label"))
        return labelled_df.select(
            monotonically_increasing_id().alias("row_id"), *HEADER
        )


def _read(spark: SparkSession, location: str, schema: str, **options: str) -> DataFrame:
    """Read CSV with ``enforceSchema`` disabled so Spark validates each file's header against the schema."""
    return spark.read.csv(
        resolve_current_folder(spark, location),
        schema,
        header=True,
        enforceSchema=False,
        **options,
    )
