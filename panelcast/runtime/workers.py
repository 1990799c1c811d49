"""Distribution of this package to Spark's Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

import panelcast
from panelcast.runtime import files
from panelcast.runtime.scratch import make_scratch_folder

_shipped_contexts: WeakSet = WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the workers as a zip archive, once per application."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            path = files.join(
                make_scratch_folder(spark, "code"), "panelcast-workers.zip"
            )
            files.write_bytes(spark, path, _package_archive())
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))
            _shipped_contexts.add(spark.sparkContext)


def _package_archive() -> bytes:
    package_dir = Path(panelcast.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
