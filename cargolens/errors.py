"""Exceptions raised by cargolens jobs."""


class CargolensError(Exception):
    """Base class for all exceptions raised by this library."""


class ConfigurationError(CargolensError):
    """A required setting is missing or invalid."""


class MissingDataError(CargolensError):
    """A required file, table, column or model is missing or empty."""


class ConflictError(CargolensError):
    """A write conflicts with the current state of the stored data, so nothing was published."""
