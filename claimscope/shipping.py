"""Distribute this package to executors so that it does not need to be installed on them."""

import io
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from claimscope.sources.files import write_bytes
from claimscope.sources.scratch import get_process_folder

_shipped_to: WeakSet = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip and ship the package, once per SparkContext, so that later Python tasks can import it."""
    with _lock:
        if spark.sparkContext in _shipped_to:
            return
        package_dir = Path(__file__).parent
        zip_buffer = io.BytesIO()
        # If not a directory, the package runs from an archive already shipped by `--py-files`.
        if package_dir.is_dir():
            with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.write(module, module.relative_to(package_dir.parent))
            path = f"{get_process_folder(spark)}/{package_dir.name}-{uuid4().hex}.zip"
            write_bytes(spark, path, zip_buffer.getvalue())
            spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)
