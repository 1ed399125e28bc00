"""Remove rows that a job has judged, without moving the texts of the others.

Rows are known by ``row_key``, a hash of id and text, since ids can be null or shared.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrow.llm.words import HashFilter, row_key


def _may_be_in(keys: DataFrame) -> Column:
    """Whether a row may be among ``row_key`` of ``keys``; false for most that are not."""
    listed = HashFilter(keys.select("row_key"))

    @F.pandas_udf("boolean")
    def may_hold(key: pd.Series) -> pd.Series:
        return pd.Series(listed.may_hold(key.to_numpy()))

    return may_hold(row_key())


def _matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` with (left_semi) or without (left_anti) a key in ``keys``."""
    listed = keys.select(F.struct("row_key").alias("listed"))
    return docs.alias("d").join(listed.alias("k"), row_key("d.") == F.col("k.listed.row_key"), how)


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows, with all their columns, whose key is not in ``gone`` (row_key).

    Only rows that a fixed-size filter can't tell from those that go are shuffled.
    """
    suspect = _may_be_in(gone)
    return docs.where(~suspect).unionAll(_matching(docs.where(suspect), gone, "left_anti"))


def once(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row for each key in ``repeated`` (row_key); rows that share a key agree in id and text."""
    rows = _matching(docs.where(_may_be_in(repeated)), repeated, "left_semi")
    return rows.groupBy(row_key()).agg(F.first(F.struct(*[F.col(f"`{c}`") for c in docs.columns])).alias("row")).select("row.*")
