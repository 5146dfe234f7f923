"""Exceptions for user-correctable errors."""


class JobError(Exception):
    """A job cannot start as configured. No output has been published."""


class InputError(JobError):
    """An input or one of its columns is missing."""


class OutputError(JobError):
    """Writing to the output location would destroy something that is not an earlier output."""
