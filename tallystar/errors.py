"""Exceptions that callers are expected to handle."""


class TallystarError(Exception):
    """Base class for all exceptions the library raises explicitly."""


class SettingsError(TallystarError):
    """A setting is missing or invalid. Raised before any changes are made."""


class SchemaError(TallystarError):
    """The input columns cannot be mapped to the target table's schema."""


class DataQualityError(TallystarError):
    """Data failed a quality gate or a validation check."""


class PublishError(TallystarError):
    """New files could not be published, usually because a concurrent writer committed first."""
