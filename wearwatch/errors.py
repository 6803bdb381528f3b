"""User-correctable errors. The CLI prints them without a traceback."""


class UsageError(Exception):
    """Raised when a job receives invalid inputs or settings."""


class MissingColumnsError(UsageError):
    """Raised when a source is missing required columns."""


class NoTrainingRowsError(UsageError):
    """Raised when there are no usable training rows."""


class ModelNotFoundError(UsageError):
    """There is no saved model at a location."""

    def __init__(self, location: str) -> None:
        super().__init__(f"no saved model at {location}; train one first")


class UnusableModelError(UsageError):
    """Raised when a model cannot be used to score fleet data."""

    def __init__(self, reason: str) -> None:
        super().__init__(f"the model cannot be used: {reason}")
