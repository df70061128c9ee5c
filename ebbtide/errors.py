"""Exceptions caused by the data rather than by the code or the cluster."""


class DataError(Exception):
    """The input violates a constraint that a job guarantees to downstream consumers."""


class MissingInputError(DataError):
    """A required input file, table or model does not exist."""
