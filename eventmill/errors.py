"""Exceptions for expected job failures."""


class JobError(Exception):
    """Non-retryable job failure caused by invalid arguments or data. The message describes the cause."""
