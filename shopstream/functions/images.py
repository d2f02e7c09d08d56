"""Row images of captured changes: arrays of (name, value, is_null, updated) structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def image_map(image: Column) -> Column:
    """map<name, value> of an image; a SQL NULL (is_null) becomes a NULL value."""
    return F.map_from_entries(F.transform(
        image, lambda c: F.struct(c["name"].alias("key"), F.when(~c["is_null"], c["value"]).alias("value"))))


def image_value(image: Column, name: str) -> Column:
    """The text of one column of an image (NULL when is_null or absent)."""
    hit = F.filter(image, lambda c: c["name"] == F.lit(name))
    first = F.get(hit, 0)
    return F.when(~first["is_null"], first["value"])


def changed_names(image: Column) -> Column:
    """Sorted names of the columns flagged as updated."""
    return F.array_sort(F.transform(F.filter(image, lambda c: F.coalesce(c["updated"], F.lit(False))),
                                    lambda c: c["name"]))


def image_json(image: Column) -> Column:
    """A flat JSON object of the image, name to text; a SQL NULL becomes JSON null."""
    return F.to_json(image_map(image))
