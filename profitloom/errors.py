"""Errors raised while a job is being planned, before any result is written."""


class MissingSourceError(FileNotFoundError):
    """A required source is missing from the input directory."""


class SchemaError(ValueError):
    """An input is missing a required table or column."""
