"""Outputs that are replaced as a whole, while readers keep reading them.

Every run writes into a folder of its own under the output's root. When all of
it is written, a small pointer file names it. Pointers are numbered, and the
highest number counts. So a reader who follows the pointer always finds a whole
output, a run that stops halfway changes nothing, and nothing is ever deleted:
old versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from clicksift.sources.tables import filesystem

_POINTER = "current-"


def _pointers(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    fs, folder = filesystem(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(((int(n.removeprefix(_POINTER)), n) for n in names if n.startswith(_POINTER)), reverse=True)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder or file that the newest pointer under ``root`` names; None before the first version."""
    for _, name in _pointers(spark, root):
        fs, path = filesystem(spark, f"{root}/{name}")
        stream = fs.open(path)
        try:
            target = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        # A pointer is empty for the moment in which it is written; the one before still holds.
        if target:
            return f"{root}/{target}"
    return None


def publish_version(spark: SparkSession, root: str, write: Callable[[str], object], name: str = "") -> str:
    """Let ``write`` fill a new path under ``root``, make it the current version and return it.

    ``name`` is put below the version's own folder, for outputs that are one file."""
    target = f"run-{uuid.uuid4().hex[:12]}" + (f"/{name}" if name else "")
    write(f"{root}/{target}")
    number = max((n for n, _ in _pointers(spark, root)), default=0) + 1
    fs, pointer = filesystem(spark, f"{root}/{_POINTER}{number:06d}")
    # Fails if another run has just taken the number, rather than hide that run's output.
    stream = fs.create(pointer, False)
    try:
        stream.write(bytearray(target.encode()))
    finally:
        stream.close()
    return f"{root}/{target}"
