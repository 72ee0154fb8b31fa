"""Session-level helpers: the shared work folder and shipping the package to workers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs write intermediate tables, quarantines and stream checkpoints below
    it. It must be set on the session (a shared file system on a cluster).
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set on this session; point it at a shared folder")
        # Single-machine session: a private folder on this machine is shared by all workers.
        import tempfile

        root = tempfile.mkdtemp(prefix="txrisk-local-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared folder; `fresh` adds a unique run suffix."""
    base = "/".join([checkpoint_root(spark), "txrisk", *parts])
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base


METHOD_CONF = "spark.sql.codegen.hugeMethodLimit"
COMPILED_BYTES = 8000  # the JVM only interprets longer methods


@contextmanager
def compiled_expressions(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside split very wide expressions into methods that the JVM compiles."""
    before = spark.conf.get(METHOD_CONF)
    spark.conf.set(METHOD_CONF, str(COMPILED_BYTES))
    try:
        yield
    finally:
        spark.conf.set(METHOD_CONF, before)


_shipped: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make `txrisk` importable on executors before a Python UDF runs.

    The package is zipped once per session and added with addPyFile, in local
    mode too, as workers don't inherit the folder that the driver was started in.
    """
    sc = spark.sparkContext
    key = id(sc)
    if key in _shipped:
        return
    _shipped.add(key)
    import shutil
    import tempfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="txrisk-zip-")
    archive = shutil.make_archive(os.path.join(out, "txrisk"), "zip", os.path.dirname(pkg_dir), "txrisk")
    sc.addPyFile(archive)
