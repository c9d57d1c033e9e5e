"""A bounded sample of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier learns from at most.
MOST_ROWS = 10_000


def labelled_sample(texts: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """At most ``most_rows`` rows (``text``, ``label``), drawn by a hash of the id.

    Both inputs have ``id``. The drawn labels are few enough to broadcast.
    """
    known = labels.where("id is not null and label is not null").select("id", "label")
    drawn = known.orderBy(F.xxhash64("id", F.lit("sample")), "id", "label").limit(most_rows)
    return texts.join(F.broadcast(drawn), "id").select("text", "label")
