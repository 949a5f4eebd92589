"""CSV outputs that read back unchanged, and publication through a staging path.

The CSV dialect is a headed UTF-8 file in which fields are quoted when
needed, inner quotes are doubled, empty strings are empty fields and values
are never trimmed, so strings with commas, quotes, outer spaces and
non-ASCII letters survive a round trip.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksift.sources.tables import filesystem

LOG = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_folder(df: DataFrame, folder: str, single_file: bool = False, order_by: Sequence = ()) -> None:
    """Write ``df`` as CSV part files into a new ``folder``, sorted by
    ``order_by``. With ``single_file`` one writer task sorts and writes all rows."""
    if single_file:
        out = df.repartition(1)
        out = out.sortWithinPartitions(*order_by) if order_by else out
    else:
        out = df.orderBy(*order_by) if order_by else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a file written with :data:`CSV_OPTIONS`. Our outputs hold no
    nulls, so an empty field is read back as the empty string it was."""
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
    cols = [F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
            else F.col(f.name) for f in schema.fields]
    return raw.select(*cols)


def _single_part(spark: SparkSession, folder: str):
    fs, root = filesystem(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("part-")
             and s.getPath().getName().endswith(".csv")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    return fs, root, parts[0]


def write_csv_file(df: DataFrame, path: str, order_by: Sequence = ()) -> str:
    """Write one headed CSV file at ``path`` (which must not exist): the rows
    go to a staging folder beside it and the single part file is renamed."""
    spark = df.sparkSession
    staging = f"{path}._staging-{uuid.uuid4().hex[:12]}"
    write_csv_folder(df, staging, single_file=True, order_by=order_by)
    fs, root, part = _single_part(spark, staging)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(part, target):
        raise OSError(f"could not move {part} to {path}")
    fs.delete(root, True)
    return path


def publish(df: DataFrame, path: str, single_file: bool = True, order_by: Sequence = ()) -> str | None:
    """Replace whatever is at ``path`` with the rows of ``df``. Readers never
    see a partial file; between the two renames they find none.

    The rows are written completely to a staging path on the same file
    system first; the old content is then moved aside to
    ``<path>.replaced-<run>`` (kept, not deleted) and the staging result is
    renamed onto ``path``. Returns the path the old content moved to."""
    spark = df.sparkSession
    run = uuid.uuid4().hex[:12]
    staging = f"{path}._staging-{run}"
    write_csv_folder(df, staging, single_file=single_file, order_by=order_by)
    jvm = spark.sparkContext._jvm
    fs, staging_root = filesystem(spark, staging)
    target = jvm.org.apache.hadoop.fs.Path(path)
    if single_file:
        _, _, source = _single_part(spark, staging)
    else:
        source = staging_root
    moved_to = None
    if fs.exists(target):
        moved_to = f"{path}.replaced-{run}"
        if not fs.rename(target, jvm.org.apache.hadoop.fs.Path(moved_to)):
            raise OSError(f"could not move the previous {path} aside")
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {path}")
    if single_file:
        fs.delete(staging_root, True)
    LOG.info("published %s", path)
    return moved_to


AUDIT_COLUMNS = ["User_agent", "is_bot", "votes", "detected_by", "category"]
DELTA_COLUMNS = ["User_agent", "BOT_DETECTION", "category"]


def write_audit(verdicts: DataFrame, path: str) -> str:
    """Every verdict of a run, bot or not, as one headed CSV file."""
    return write_csv_file(verdicts.select(*AUDIT_COLUMNS), path, ["User_agent"])


def publish_delta(delta: DataFrame, path: str, dry_run: bool = False, warn_rows: int = 50_000,
                  single_file: bool = True) -> dict:
    """Publish a delta to its fixed path through a staging path. Nothing is
    written for an empty delta or on a dry run; above ``warn_rows`` rows a
    warning is logged and the delta is still published. Returns the row
    count, the volume status and whether it was written."""
    rows = delta.select(*DELTA_COLUMNS)
    n = rows.count()
    status = "empty" if n == 0 else ("over_limit" if n > warn_rows else "normal")
    if status == "over_limit":
        LOG.warning("delta has %d rows, above the %d-row warning level; publishing anyway", n, warn_rows)
    written = n > 0 and not dry_run
    if written:
        publish(rows, path, single_file, ["User_agent"])
    return {"n_rows": n, "status": status, "published": written}


def write_review(review: DataFrame, path: str) -> str:
    """The behavioural review list, highest probability first, as one CSV
    file. The list is for people; nothing here touches the registry."""
    return write_csv_file(review, path, [F.desc_nulls_last("bot_proba"), F.asc("session_id")])
