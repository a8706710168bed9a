"""Random sampling and small ordered selections.

Sampling is a single map-side pass (no shuffle). A row's place in its file
decides whether it is taken, so the same files and seed give the same rows
however the files are split among tasks. Text files don't number their rows;
there the row's content decides, so equal rows are taken or left together.
The train/test split uses a hash of the row id instead (see ``plans.training``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rows_are_numbered(df: DataFrame) -> bool:
    """Whether every row's place in its file is known."""
    try:
        return "row_index" in df.select("_metadata.*").columns
    except AnalysisException:  # rows from files of several kinds have no such columns
        return False


def sample_rows(df: DataFrame, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Sample without replacement of rows read from files: each row is kept independently with ``fraction``."""
    place = ["_metadata.file_path", "_metadata.row_index"] if _rows_are_numbered(df) else df.columns
    return df.where(F.pmod(F.xxhash64(*place, F.lit(seed)), F.lit(1 << 40)) < int(fraction * (1 << 40)))


def smallest_by(df: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``column`` (a top-k: each task keeps only n rows)."""
    return df.orderBy(F.col(column).asc_nulls_last()).limit(n)
