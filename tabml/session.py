"""Session and storage helpers.

Jobs that write tables or keep streaming progress need a folder every executor
can reach.  The cluster names it in ``spark.checkpoint.dir``; the helpers below
read that setting and only invent a folder when Spark runs in local mode, where
a machine-local folder is the shared folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tabml") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution stays on so shuffle partitions coalesce and skewed
    joins split at run time; the web UI is off.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the session names one.  Only a
    local-mode session without that setting gets a fresh temporary folder,
    which is then registered as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="tabml-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
        _LOCAL_ROOTS[key] = root
    return _LOCAL_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the checkpoint root and return the folder."""
    root = checkpoint_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


# Part of every stable folder's name; it changes whenever the layout of what
# jobs keep there changes, so state in an older layout is never resumed.
STATE_LAYOUT = "2"


def stable_folder(spark: SparkSession, purpose: str, *keys: str) -> str:
    """A folder named by its purpose and inputs, so a rerun finds it again.

    Streaming jobs keep their progress here: running the same job over the
    same source resumes where the previous run stopped.
    """
    digest = hashlib.sha1("\x1f".join((STATE_LAYOUT, *keys)).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{purpose}-{digest}"


def run_concurrently(*actions):
    """Run independent Spark actions as concurrent jobs; return their results in order.

    Small jobs (a few stages each) leave most executors idle; submitting them
    together lets the scheduler overlap them.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
