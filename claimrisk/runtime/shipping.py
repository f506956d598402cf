"""Make the library importable in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from claimrisk.runtime import files
from claimrisk.runtime.scratch import new_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_lock = threading.Lock()
_shipped_applications: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to all executors, once per application.

    This is a no-op if the library was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_applications or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = f"{new_scratch_folder(spark, _PACKAGE_DIR.name)}.zip"
        files.create(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_applications.add(sc.applicationId)
