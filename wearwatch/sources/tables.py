"""Input table schemas and the data sources they can be read from."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StructField

from wearwatch.errors import MissingColumnsError, UsageError
from wearwatch.sources import filesystem
from wearwatch.sources.matrix_csv import MatrixCsv
from wearwatch.sources.outputs import read_table
from wearwatch.sources.scratch import checkpoint_rows
from wearwatch.sources.walk import FileTree, PagedFileTree

# Without a fetch size, the PostgreSQL driver loads a task's entire result set at once.
_JDBC_DEFAULTS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}


@dataclass(frozen=True)
class Database:
    """A database table, configured with Spark JDBC options: ``url``, ``dbtable`` and credentials.

    To read a large table in parallel, set ``numPartitions`` and a numeric or date ``partitionColumn``. Partition
    bounds are queried unless provided. The options are excluded from ``repr`` to keep passwords out of logs.
    """

    options: Mapping[str, str] = field(repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table without time zone conversion. Filters and projections are pushed down to the database."""
        options = {**_JDBC_DEFAULTS, **self.options}
        if "partitionColumn" in options and "lowerBound" not in options:
            column = options.pop("partitionColumn")
            bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {options['dbtable']}) ends"
            bounds_df = spark.read.load(
                format="jdbc", **options | {"dbtable": bounds_query}
            )
            low, high = bounds_df.select(
                *(col(name).cast("string") for name in bounds_df.columns)
            ).first()
            if low is not None:
                options |= {
                    "partitionColumn": column,
                    "lowerBound": low,
                    "upperBound": high,
                }
        return spark.read.load(format="jdbc", **options)


Source = str | Database | FileTree | PagedFileTree | MatrixCsv
"""A table's data source. A string is the path to a Parquet file or directory."""


def snapshot(df: DataFrame, source: Source) -> DataFrame:
    """Checkpoint a database source so repeated reads see the same rows. Other sources are returned unchanged."""
    return checkpoint_rows(df) if isinstance(source, Database) else df


@dataclass(frozen=True)
class Table:
    """An input table schema: ``columns`` required by every job, and ``extras`` that only some jobs request."""

    name: str
    columns: Mapping[str, str]
    extras: Mapping[str, str] = field(default_factory=dict)

    def located_in(self, data_dir: str) -> str:
        """Return the table's default Parquet path under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, source: Source, *extras: str) -> DataFrame:
        """Read the declared columns as their declared types. Values that cannot be cast become null."""
        try:
            df = (
                read_table(spark, source)
                if isinstance(source, str)
                else source.read(spark)
            )
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise UsageError(f"there is no {self.name} at {source!r}") from error
            raise
        expected_types = self._declared(extras)
        fields = {column.name.lower(): column for column in df.schema}
        if missing := [name for name in expected_types if name not in fields]:
            raise MissingColumnsError(
                f"{self.name} from {source!r} lacks the columns {', '.join(missing)}"
            )
        return df.select(
            *(
                _cast_if_needed(fields[name], dtype).alias(name)
                for name, dtype in expected_types.items()
            )
        )

    def stream(
        self, spark: SparkSession, source: str | FileTree, *extras: str, **options: str
    ) -> DataFrame:
        """Read the declared columns as a stream from files arriving at ``source``."""
        if isinstance(source, FileTree):
            return source.stream(spark, options)
        if not isinstance(source, str):
            raise UsageError(
                f"a stream of {self.name} needs a location where files land, not {source!r}"
            )
        if filesystem.is_file(spark, source):
            # A file stream requires a directory or a glob, so express a single file as a glob.
            parent_dir, _, name = filesystem.qualify_path(spark, source).rpartition("/")
            source = f"{parent_dir}/{{{name}}}"
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in self._declared(extras).items()
        )
        return spark.readStream.schema(schema).options(**options).parquet(source)

    def _declared(self, extras: tuple[str, ...]) -> dict[str, str]:
        return {**self.columns, **{name: self.extras[name] for name in extras}}


def _cast_if_needed(column: StructField, dtype: str) -> Column:
    """Cast a column only when needed, because a cast prevents predicate pushdown to a database.

    Numeric columns keep their type when the target is a decimal, since the cast would round 3.999 up to 4.00.
    """
    keep_numeric_type = dtype.startswith("decimal") and isinstance(
        column.dataType, NumericType
    )
    if keep_numeric_type or column.dataType.simpleString() == dtype:
        return col(column.name)
    return col(column.name).try_cast(dtype)


SENSOR_FILES = Table(
    "sensor_files",
    {"path": "string", "content": "string", "modified_at": "timestamp_ntz"},
)
SENSOR_FEED = Table(
    "sensor_readings",
    {
        "flight_id": "bigint",
        "aircraft": "string",
        "flight_day": "date",
        "ts": "timestamp_ntz",
        "value": "double",
    },
    extras={"received_at": "timestamp_ntz"},
)
UTILIZATION = Table(
    "aircraft_utilization",
    {
        "aircraftid": "string",
        "timeid": "date",
        "flighthours": "double",
        "flightcycles": "int",
        "delayedminutes": "decimal(7,2)",
    },
    extras={"loaded_at": "timestamp_ntz"},
)
INTERRUPTIONS = Table(
    "operation_interruptions",
    {
        "aircraftregistration": "string",
        "starttime": "timestamp_ntz",
        "subsystem": "string",
        "kind": "string",
    },
    extras={"interruption_id": "bigint", "reported_at": "timestamp_ntz"},
)
REQUESTS = Table(
    "score_requests",
    {"request_id": "bigint", "aircraft": "string", "day_text": "string"},
    extras={"requested_at": "timestamp_ntz"},
)
ARCHIVED_MATRIX = Table(
    "archived_matrix",
    {
        "row_id": "bigint",
        "fh": "string",
        "fc": "string",
        "dm": "string",
        "sensoravg": "string",
        "label": "string",
    },
)
EVALUATION_PAIRS = Table(
    "evaluation_pairs",
    {
        "run_id": "bigint",
        "label": "double",
        "prediction": "double",
        "probability": "double",
    },
)
TREE_NODES = Table(
    "tree_nodes",
    {
        "model_id": "bigint",
        "node_no": "int",
        "left_child": "int",
        "right_child": "int",
        "feature_index": "int",
        "threshold": "double",
        "prediction": "double",
        "class_counts": "array<bigint>",
    },
)


@dataclass(frozen=True)
class FleetSources:
    """Sources for the three inputs of the labelled matrix. A source may be None if the job does not read it."""

    sensor_files: Source | None = None
    utilization: Source | None = None
    interruptions: Source | None = None

    @classmethod
    def in_folder(cls, data_dir: str) -> "FleetSources":
        """Return sources pointing to the three tables' default paths under ``data_dir``."""
        return cls(
            *(
                table.located_in(data_dir)
                for table in (SENSOR_FILES, UTILIZATION, INTERRUPTIONS)
            )
        )
