"""Quarantine storage for rejected rows that a job cannot include in its own output."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame

from rowloom.sources.scratch import get_checkpoint_dir
from rowloom.sources.tables import replace_parquet

log = logging.getLogger(__name__)

QUARANTINE_DIR_KEY = "spark.rowloom.quarantineDir"


def quarantine_rows(frame: DataFrame, label: str) -> int:
    """Write the rows, if any, to quarantine and log their count and path. Return the row count.

    Rows go to a new directory under ``<spark.rowloom.quarantineDir>/<label>``. By default this is
    inside the checkpoint directory and shares its lifetime. ``frame`` is evaluated twice, so its
    plan must not include model calls.
    """
    if frame.first() is None:
        return 0
    spark = frame.sparkSession
    root = (
        spark.conf.get(QUARANTINE_DIR_KEY, None)
        or f"{get_checkpoint_dir(spark)}/quarantine"
    )
    path = f"{root}/{label}/{uuid.uuid4().hex}"
    n_rows = replace_parquet(frame, path).count()
    log.warning("Set aside %d %s in %s", n_rows, label.replace("-", " "), path)
    return n_rows
