"""Making the package importable in executors' Python workers.

Jobs whose tasks run Python (Arrow UDFs, ``mapInPandas``) need ``sparklake``
on the workers.  Clusters usually ship it with ``--py-files`` or in the
image; when the workers cannot see it, :func:`ship_package` zips the package
into the session's checkpoint folder and registers it with ``addPyFile``.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def _package_zip() -> tuple[bytes, str]:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in sorted(os.walk(root)):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    arc = os.path.join("sparklake", os.path.relpath(full, root))
                    info = zipfile.ZipInfo(arc, date_time=(2020, 1, 1, 0, 0, 0))
                    with open(full, "rb") as f:
                        zf.writestr(info, f.read())
    data = buf.getvalue()
    return data, hashlib.sha256(data).hexdigest()[:16]


def ship_package(spark: SparkSession) -> None:
    """Register the package with the session's executors once per context.
    Only a checkpoint folder on a local or mounted file system is used;
    elsewhere the deployment must provide the package."""
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        return
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local:
        _SHIPPED.add(id(sc))
        return
    data, digest = _package_zip()
    folder = os.path.join(local, "sparklake", "_package")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"sparklake-{digest}.zip")
    if not os.path.exists(path):
        tmp = f"{path}.{os.getpid()}.tmp"
        with open(tmp, "wb") as f:
            f.write(data)
        os.replace(tmp, path)
    sc.addPyFile(path)
    _SHIPPED.add(id(sc))
