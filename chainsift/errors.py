"""User-correctable job errors. The CLI reports them without a traceback."""


class JobError(Exception):
    """A job cannot continue with the given settings or input data."""


class InvalidSettingsError(JobError):
    """A setting is missing, unknown or has an invalid value."""


class SchemaMismatchError(JobError):
    """A table's columns do not match the declared schema."""


class InsufficientWalletsError(JobError):
    """A label class has too few wallets to appear in the test set and in every cross-validation fold."""


class ModelNotFoundError(JobError):
    """No classifier has been saved yet."""
