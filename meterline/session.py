"""Where jobs keep their outputs and lineage cuts.

Outputs go under ``spark.meterline.output.dir`` when the session sets it, else under
the session's warehouse directory.  Lineage cuts (``DataFrame.checkpoint``) and
streaming progress use the folder named by ``spark.checkpoint.dir``; only when
the session leaves it unset is a folder under the output root used instead.
On a cluster both settings should name shared storage.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.meterline.output.dir"


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") and len(path) > 1 else path


def session_key(spark: SparkSession) -> str:
    """Identifies one running application, for per-session caches."""
    return spark.sparkContext.applicationId


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = _strip_slash(spark.conf.get("spark.sql.warehouse.dir")) + "/meterline"
    return _strip_slash(root)


def data_tag(data_dir: str) -> str:
    """A short, stable folder name for one input folder, so that runs over
    different inputs never share an output table."""
    path = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(path.encode()).hexdigest()[:8]
    base = os.path.basename(_strip_slash(path)) or "data"
    return f"{base}-{digest}"


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return "/".join([output_root(spark), data_tag(data_dir), *parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, made known to the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_slash(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return _strip_slash(sc.getCheckpointDir() or configured)


def stream_checkpoint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Progress folder of one streaming job over one input folder.

    Progress belongs to the output it describes, so the folder is keyed by
    the output root as well: a job writing somewhere else starts afresh."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    root = _strip_slash(conf) if conf else output_root(spark) + "/_checkpoints"
    sink = hashlib.sha1(output_root(spark).encode()).hexdigest()[:8]
    return "/".join([root, "streams", sink, data_tag(data_dir), name])


# Settings these jobs are designed around at cluster scale.  They are SQL
# settings a running session accepts; `apply_scale_settings` only fills in
# those the session has not set, so a cluster's own choices win.
SCALE_SETTINGS = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed
    # ones in joins and rebalanced writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Large scan splits; many row groups per file still split further.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Predicates and nested-field pruning reach the Parquet reader.
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def apply_scale_settings(spark: SparkSession) -> dict[str, str]:
    """Set each scale setting the session leaves unset; returns what was set."""
    applied = {}
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) is not None or not spark.conf.isModifiable(key):
            continue
        spark.conf.set(key, value)
        applied[key] = value
    return applied
