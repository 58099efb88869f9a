"""Column expressions that extract fields from the catalog service's track and artist documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def release_year(release_date: Column | str) -> Column:
    """Extract the year from a date with year, month or day precision. Null unless the year has one to four digits."""
    return F.regexp_substr(release_date, F.lit(r"\A[0-9]{1,4}(?=-|\z)")).cast("int")


def middle_image_url(images: Column | str) -> Column:
    """Return the URL of the middle image in an array sorted by size, or null if the array is empty."""
    return F.get(images, F.shiftright(F.array_size(images), 1))["url"]


def first_artist(artists: Column | str) -> Column:
    """Return a track's primary artist as a struct of id and name, or null if none is credited."""
    return F.get(artists, 0)
