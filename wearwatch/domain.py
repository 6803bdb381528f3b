"""Domain definitions shared by all jobs: keys, features, classes and the labelling rule."""

from dataclasses import dataclass

AIRCRAFT_DAY = ["aircraft", "day"]

# Daily flight hours, flight cycles and delayed minutes. Tree feature indices follow this order.
UTILIZATION_COLUMNS = ["fh", "fc", "dm"]
FEATURES = [*UTILIZATION_COLUMNS, "sensor_avg"]

# The two fractional features are cast to 32-bit floats for both training and scoring.
MODEL_TYPES = {"fh": "float", "fc": "int", "dm": "int", "sensor_avg": "float"}

# Class labels, ordered by class index.
NO_MAINTENANCE = "NoMaintenance"
MAINTENANCE = "Maintenance"
CLASSES = (NO_MAINTENANCE, MAINTENANCE)

# The subsystem monitored by the sensor, the unscheduled interruption kinds, and the prediction horizon.
MONITORED_SUBSYSTEM = "3453"
UNSCHEDULED_KINDS = ("Delay", "Safety", "AircraftOnGround")
HORIZON_DAYS = 7

# Sensor sampling interval.
CADENCE_MINUTES = 5

# Request statuses in order of precedence: a request gets the first one that applies.
BAD_DAY = "bad_day"
NO_UTILIZATION = "no_utilization"
NO_SENSOR = "no_sensor"
OK = "ok"

# Training defaults: random seed, holdout fraction, and tree hyperparameters.
SEED = 123456
TEST_FRACTION = 0.3
MAX_DEPTH = 5
MAX_BINS = 32


@dataclass(frozen=True)
class LabelRule:
    """Defines the prediction horizon and which interruptions count as maintenance events.

    A day is labelled Maintenance if an event starts on it or on one of the next ``horizon_days - 1`` days.
    """

    subsystem: str = MONITORED_SUBSYSTEM
    kinds: tuple[str, ...] = UNSCHEDULED_KINDS
    horizon_days: int = HORIZON_DAYS

    def __post_init__(self) -> None:
        if self.horizon_days < 1:
            raise ValueError(
                f"horizon_days must be at least 1, not {self.horizon_days}"
            )


DEFAULT_RULE = LabelRule()
