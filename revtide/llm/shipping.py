"""Distribute code and model files to executors, including executors added later."""

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

from revtide.storage.files import SharedPath
from revtide.storage.scratch import create_scratch_folder

_PACKAGE_ROOT = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library once per application so Python workers can import it without installing it.

    Skipped if the library was imported from an archive, which means it was already submitted with
    ``--py-files``.
    """
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_ROOT.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE_ROOT.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_ROOT.parent)), module.read_bytes()
                )
        spark.sparkContext.addPyFile(_stage_file(spark, zip_buffer.getvalue(), ".zip"))
        _shipped_contexts.add(spark.sparkContext)


def ship_file(spark: SparkSession, content: bytes) -> str:
    """Ship ``content`` to every executor and return the file name for :func:`get_shipped_file`."""
    path = _stage_file(spark, content, ".bin")
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def get_shipped_file(name: str) -> Path:
    """Return the local path of a shipped file."""
    return Path(SparkFiles.get(name))


def _stage_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    path = SharedPath(
        spark, f"{create_scratch_folder(spark)}/revtide-{uuid.uuid4().hex}{suffix}"
    )
    with path.create() as append:
        append(content)
    return str(path)
