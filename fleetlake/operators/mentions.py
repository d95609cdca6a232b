"""Which ids occur in messages, also in broken ones that no parser reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted_ids(rows: DataFrame, ids: DataFrame, id_column: str, text_column: str, keep: list[str]) -> DataFrame:
    """``keep`` and the id, for every row and each id that stands between double quotes somewhere in its text.

    A text is cut at its quotes, so an id is found by equality and not by searching every text for every id. ``ids`` has
    one column of distinct texts; an id that itself has quotes covers several pieces.
    """
    length = F.length(id_column)
    shape = ids.agg(F.min(length), F.max(length), F.collect_set(F.size(F.split(id_column, '"', -1)))).first()
    shortest, longest, widths = shape[0] or 0, shape[1] or 0, sorted(shape[2]) or [1]
    cut = rows.select(*keep, F.split(F.col(text_column).cast("string"), '"', -1).alias("_pieces"))
    # What stands before the first quote or after the last one isn't between quotes. An id without quotes is a piece as it is.
    inner = ["if(size(_pieces) > 2, slice(_pieces, 2, size(_pieces) - 2), array())" if w == 1 else
             f"if(size(_pieces) > {w + 1}, transform(sequence(2, size(_pieces) - {w}), k -> array_join(slice(_pieces, k, {w}), '\"')), array())"
             for w in widths]
    likely = F.expr(f"array_distinct(filter(concat({', '.join(inner)}), x -> length(x) between {shortest} and {longest}))")
    return cut.select(*keep, F.explode(likely).alias(id_column)).join(ids, id_column).select(*keep, id_column)
