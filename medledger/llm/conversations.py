"""Conversations as rows of turns, and as one row each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gathered(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row for each turn; ``turns`` is an array of (role, text).

    Turns are ordered by ``turn``, NULL first, then by role and text; repeated
    rows stay.  A NULL role or text is empty.  Rows without an id are one
    conversation.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = F.sort_array(F.collect_list(turn))
    return rows.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", F.transform(
        "turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))
