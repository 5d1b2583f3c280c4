"""Shared scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cartsignal.sources import files

_INTERMEDIATE_FOLDERS: ContextVar[list[str]] = ContextVar("intermediate_folders")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below the shared folder named by ``spark.checkpoint.dir``."""
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/cartsignal/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputation and truncate its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    _INTERMEDIATE_FOLDERS.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    compute: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate scratch tables it materialized."""
    intermediate_paths: list[str] = []
    token = _INTERMEDIATE_FOLDERS.set(intermediate_paths)
    try:
        df = compute()
    finally:
        _INTERMEDIATE_FOLDERS.reset(token)
    result = materialize(df, prefix)
    for path in intermediate_paths:
        files.remove_scratch_folder(df.sparkSession, path)
    return result


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="cartsignal-")
