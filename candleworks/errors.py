"""Job exceptions that a scheduler can distinguish from Spark errors."""


class JobError(RuntimeError):
    """A job aborted, leaving its target table unchanged."""


class EmptyInputError(JobError):
    """The input is empty, and publishing it would wipe a table that downstream consumers depend on."""


class ConcurrentWriteError(JobError):
    """Another writer published a new table version after this writer opened the table."""


class InvalidRowsError(JobError):
    """The input has invalid rows, and the job is configured to fail instead of loading only the valid ones."""
