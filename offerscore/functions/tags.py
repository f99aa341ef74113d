"""Tag normalisation and tag-set similarity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character mapping applied after lower-casing to normalise a tag.
CHARS_TO_REPLACE = "áéíóú "
REPLACEMENT_CHARS = "aeiou_"


def standard_tag(tag: Column | str) -> Column:
    """Normalise a tag: lower-case it, strip acute accents and replace spaces with underscores.

    Nothing else changes: ``ñ``, ``ü`` and combining accents stay, and nothing is trimmed.
    """
    return F.translate(F.lower(tag), CHARS_TO_REPLACE, REPLACEMENT_CHARS)


def collect_tag_set(tag: Column | str) -> Column:
    """Aggregate raw tags into a sorted array of distinct normalised tags."""
    return F.sort_array(F.collect_set(standard_tag(tag)))


def overlap(left: Column | str, right: Column | str) -> Column:
    """Return the size of the intersection of two sets."""
    return F.size(F.array_intersect(left, right)).cast("long")


def cosine(intersection_size: Column, left_size: Column, right_size: Column) -> Column:
    """Compute the cosine similarity of two binary vectors from their intersection and set sizes."""
    return intersection_size / F.sqrt(left_size.cast("double") * right_size)


def set_cosine(left: str, right: str) -> Column:
    """Compute the cosine similarity of two non-empty sets."""
    return cosine(overlap(left, right), F.size(left), F.size(right))
