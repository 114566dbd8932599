"""Result tables under fixed names, replaced by each run at once.

Every run of a job writes its tables to a new folder below the job's output
folder.  When all are written, one row added to ``published`` makes them the
current ones, which :func:`read_current` finds.  A run that fails changes
nothing, and whoever reads an earlier result can go on.  Old runs stay until
someone deletes their folders below ``runs``.

Without a given folder, a job's outputs are in a folder of its name under
``spark.defectscope.output.dir``, or under ``defectscope`` in the session's
warehouse if that isn't set.  Intermediate data and streaming checkpoints go
to ``spark.checkpoint.dir``.  On a cluster both must be storage that every
executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED = "number long, folder string"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    A local session without one gets a fresh temporary folder.  On a cluster
    that would be a different disk for every executor, so there it is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = context.getConf().get("spark.checkpoint.dir")
        if not configured and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="defectscope-"))
    return context.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """The folder of ``job``'s outputs, the same on every run."""
    root = spark.conf.get("spark.defectscope.output.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/defectscope"
    return f"{root.rstrip('/')}/{job}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the intermediate data of one run of ``job``."""
    return f"{ensure_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def _published(spark: SparkSession, out_dir: str) -> tuple[int, str | None]:
    """Number and folder of the current run of the job that writes to ``out_dir``; 0 and None before the first."""
    try:
        runs = spark.read.schema(PUBLISHED).parquet(f"{out_dir.rstrip('/')}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    last = runs.agg(F.max(F.struct("number", "folder")).alias("last")).first()["last"]
    return (0, None) if last is None else tuple(last)


@contextmanager
def new_version(spark: SparkSession, out_dir: str) -> Iterator[str]:
    """A new folder for the tables of one run, which become the current ones if the block ends without an error."""
    number = _published(spark, out_dir)[0] + 1
    folder = f"runs/{number:06d}-{uuid.uuid4().hex[:8]}"
    yield f"{out_dir.rstrip('/')}/{folder}"
    spark.createDataFrame([(number, folder)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{out_dir.rstrip('/')}/published")


def has_version(spark: SparkSession, out_dir: str) -> bool:
    """Whether a run that writes to ``out_dir`` has finished."""
    return _published(spark, out_dir)[1] is not None


def read_current(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the last finished run that wrote to ``out_dir``."""
    folder = _published(spark, out_dir)[1]
    if folder is None:
        raise FileNotFoundError(f"no finished run in {out_dir}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{folder}/{name}")


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as ``{folder}/{name}`` and return the written table.

    Reading the table back cuts the lineage, so later outputs derived from it
    do not recompute the job.
    """
    path = f"{folder.rstrip('/')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
