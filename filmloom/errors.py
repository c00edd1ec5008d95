"""Exception types for failures that callers may want to handle separately."""


class SchemaError(ValueError):
    """An input is missing a required column or does not match the expected schema."""


class TooManyColumnsError(ValueError):
    """The data would produce more columns than Spark can reasonably plan."""


class TableExistsError(RuntimeError):
    """A table that must be created only once already exists."""


class TableWriteError(RuntimeError):
    """A table write did not complete."""


class UploadOrderError(ValueError):
    """An upload arrived out of order in a job whose result depends on upload order."""
