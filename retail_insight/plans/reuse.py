"""Materialising intermediates that several branches of one report read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpoint_folder(df: DataFrame) -> str | None:
    """The session's checkpoint folder (set through ``spark.checkpoint.dir``), if any."""
    return df.sparkSession.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from the written copy.

    Reports such as the single-versus-repeat tests read the order master and
    the segment table from many branches; without a cut, each branch carries
    the whole lineage, so planning and execution repeat the same work.  The
    checkpoint is a reliable write to the shared folder the cluster names,
    so it also survives the loss of executors.  Without a configured folder
    the plan is returned unchanged (same result, longer plan).
    """
    if checkpoint_folder(df) is None:
        return df
    return df.checkpoint(eager=True)
