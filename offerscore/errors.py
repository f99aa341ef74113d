"""Exceptions raised when a job cannot continue."""

from pyspark.sql import DataFrame


class OfferScoreError(Exception):
    """Base class for all errors raised explicitly by this library."""


class MissingInputError(OfferScoreError):
    """An input does not exist or was only partially written."""


class EmptyInputError(OfferScoreError):
    """An input exists but contains no data to process."""


class UnreadableFeedError(OfferScoreError):
    """None of a day's campaign responses can be parsed as a JSON array."""


class ClusterCountError(OfferScoreError):
    """The cluster count is invalid for the number of users."""


class SupersededRunError(OfferScoreError):
    """A stream depends on a run date whose results were replaced by a later run."""


class UnknownJobError(OfferScoreError):
    """No job has the requested name."""


class ConfigurationError(OfferScoreError):
    """A required setting is missing, or a supplied setting does not apply."""


def require_non_empty(df: DataFrame, input_name: str) -> DataFrame:
    """Return ``df``, or raise an ``EmptyInputError`` naming ``input_name`` if it has no rows."""
    if df.isEmpty():
        raise EmptyInputError(f"found no rows in {input_name}")
    return df
