"""Keep input rows whole while an operator works beside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def boxed(df: DataFrame, **beside: Column) -> DataFrame:
    """Each input row as one struct, with working columns beside it.

    No name of an input column can then clash with a working column.
    """
    box = F.struct(*[F.col(_name(c)) for c in df.columns]).alias(ROW)
    return df.select(box, *[column.alias(name) for name, column in beside.items()])


def unboxed(df: DataFrame, columns: list[str], **added: Column | str) -> DataFrame:
    """The input columns again, followed by ``added``.

    An added column takes the place of an input column of the same name.
    """
    new = {name.lower() for name in added}
    kept = [F.col(ROW).getField(c).alias(c) for c in columns if c.lower() not in new]
    return df.select(*kept, *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in added.items()])
