"""Exceptions for job failures caused by invalid input rather than by a bug in the job."""


class InputError(ValueError):
    """Base class for errors caused by input that cannot be processed."""


class SchemaError(InputError):
    """A required column is missing or has the wrong type."""


class IntegrityError(InputError):
    """Rows violate an integrity constraint, such as one row per client and month."""


class NotEnoughDataError(InputError):
    """There are too few rows, months or useful features to run the job."""


class MissingOutputError(InputError):
    """The required output of an upstream job is missing or incomplete."""
