"""Model artifacts: save and load the scaler, segment centres, spend regressor and rules.

Everything is stored under one folder (on the cluster's shared file system):

* ``scaler``      one-row Parquet table of means and population stds of R, F, M
* ``centres``     Parquet table (Cluster, z_recency, z_frequency, z_monetary)
* ``regressor``   MLlib ``PipelineModel``
* ``rules``       Parquet table of association rules
* ``itemsets``    Parquet table of frequent item sets

``load_artifacts`` reports every missing artifact in one error.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

TABLE_ARTIFACTS = ["scaler", "centres", "rules", "itemsets"]
MODEL_ARTIFACTS = ["regressor"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short hash of the paths, sizes and modification times of input files."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        hp = jvm.org.apache.hadoop.fs.Path(path)
        fs = hp.getFileSystem(conf)
        if not fs.exists(hp):
            parts.append(f"{path}:missing")
            continue
        status = fs.getFileStatus(hp)
        summary = fs.getContentSummary(hp)
        parts.append(f"{fs.makeQualified(hp).toString()}:{summary.getLength()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def input_key(spark: SparkSession, *paths: str) -> str:
    """A short hash of where the inputs lie: the same for every delivery to these paths."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    places = [jvm.org.apache.hadoop.fs.Path(p) for p in paths]
    return hashlib.sha1("|".join(p.getFileSystem(conf).makeQualified(p).toString() for p in places).encode()).hexdigest()[:16]


def save_table(df: DataFrame, folder: str, name: str) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/{name}")


def save_model(model: PipelineModel, folder: str, name: str = "regressor") -> None:
    model.write().overwrite().save(f"{folder}/{name}")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}")


def load_model(folder: str, name: str = "regressor") -> PipelineModel:
    return PipelineModel.load(f"{folder}/{name}")


def has_artifact(spark: SparkSession, folder: str, name: str) -> bool:
    return _exists(spark, f"{folder}/{name}")


def mark_trained_on(spark: SparkSession, folder: str, name: str, fingerprint: str) -> None:
    """Note beside artifact ``name`` which state of the input it was made from."""
    save_table(spark.createDataFrame([(fingerprint,)], "fingerprint string").coalesce(1), folder, f"{name}_input")


def trained_on(spark: SparkSession, folder: str, name: str) -> str | None:
    """The fingerprint noted for artifact ``name``, if any."""
    if not has_artifact(spark, folder, f"{name}_input"):
        return None
    return load_table(spark, folder, f"{name}_input").first()["fingerprint"]


def load_artifacts(spark: SparkSession, folder: str) -> dict:
    """Load all artifacts; raise one error naming every missing one."""
    missing = [n for n in TABLE_ARTIFACTS + MODEL_ARTIFACTS if not has_artifact(spark, folder, n)]
    if missing:
        raise FileNotFoundError(f"missing model artifacts in {folder}: {', '.join(missing)}")
    out = {n: load_table(spark, folder, n) for n in TABLE_ARTIFACTS}
    out["regressor"] = load_model(folder)
    return out
