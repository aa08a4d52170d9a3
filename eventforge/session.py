"""Session helpers: a tuned SparkSession builder and the shared work folder.

Jobs that write side tables (quarantine, staged files, streaming
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app: str = "eventforge", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session configured for the jobs in this library.

    UTC session time zone (all event times are UTC), adaptive query
    execution with skew-join handling, and the RocksDB state store for the
    running-total streams whose state is one row per key.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        STATE_STORE: ROCKSDB,
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def streaming_session(spark: SparkSession) -> SparkSession:
    """``spark`` itself if its streams keep their state in RocksDB, else a session of the same application that does."""
    if spark.conf.get(STATE_STORE, "") == ROCKSDB:
        return spark
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set(STATE_STORE, ROCKSDB)
    return session


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every time in the event model is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and side tables of this session.

    Read from the running context (``setCheckpointDir``) or the
    ``spark.checkpoint.dir`` setting.  When neither is set and the session
    runs in local mode, a private temporary folder is created and registered;
    on a cluster that is an error, since a machine-local folder is not
    visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventforge-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{job}/run-{run_id or uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path.

    Raises ValueError for another scheme: such a path would become a folder on each machine's own disk.
    """
    if re.match(r"(?!file:)[A-Za-z][A-Za-z0-9+.-]*:", path):
        raise ValueError(f"{path} is not a mounted folder")
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system, as tasks need it."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Small text file (a run id, a marker) through the Hadoop file system."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def remove_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (its staging area)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def run_id_for(spark: SparkSession, checkpoint: str) -> str:
    """The run id stored with a streaming checkpoint, created on first start.

    A restart from the same checkpoint continues the same run; a new
    checkpoint starts a new run, so its batch ids never overwrite history.
    """
    marker = f"{checkpoint.rstrip('/')}/_run_id"
    found = read_text(spark, marker)
    if found:
        return found.strip()
    rid = uuid.uuid4().hex[:12]
    write_text(spark, marker, rid)
    return rid
