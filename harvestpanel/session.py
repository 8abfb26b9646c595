"""Session settings and the shared working folder.

Jobs that write intermediate results, model bundles or streaming progress put
them under the folder named by ``spark.checkpoint.dir``, which a cluster sets to
shared storage.  Only a local session without that setting gets a fresh folder
of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # partitions of sort-merge joins, and turn joins into broadcasts only when a
    # side's measured size is under the broadcast threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streams that drop repeats keep a key per row ever seen: on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "harvestpanel", **conf: str) -> SparkSession:
    """Return a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for job outputs that must outlive a task: ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which is
    then recorded in the session so later calls agree.  A cluster session must
    name shared storage itself.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    context = spark.sparkContext
    if id(context) in _LOCAL_DIRS:
        return _LOCAL_DIRS[id(context)]
    if not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
    path = tempfile.mkdtemp(prefix="harvestpanel-")
    context.setCheckpointDir(path)
    _LOCAL_DIRS[id(context)] = path
    return path


_LOCAL_DIRS: dict[int, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    path = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, one level per part."""
    return "/".join([shared_dir(spark), *parts])


def tag_for(text: str) -> str:
    """A short stable tag naming outputs that belong to one input location."""
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]
