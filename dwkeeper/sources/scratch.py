"""Materializing intermediate results in the shared work folder.

Iterative jobs write each round to Parquet under a fresh folder of the shared
checkpoint location and read it back. This cuts the plan's lineage (a lost
executor recomputes from the last written round, not from the start) and gives
the optimizer a plain file scan to plan against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dwkeeper.session import new_work_dir


def materialize(df: DataFrame, label: str = "round") -> DataFrame:
    """Write ``df`` to a new folder in the shared work area and return it read back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path + "/data")
    return df.sparkSession.read.parquet(path + "/data")
