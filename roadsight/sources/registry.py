"""Model registry: fitted models, scalers and dictionaries saved under a manifest.

Every save goes to a fresh folder ``<root>/<name>/<uuid>`` and appends one row
to the JSON manifest ``<root>/_manifest``; :meth:`ModelRegistry.load` finds the
latest entry for a name.  Only MLlib writers and Spark readers touch storage,
so the root can be any Hadoop-compatible path (HDFS, object storage, local).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsight.session import checkpoint_dir

MODEL_DIR_SETTING = "spark.roadsight.modelDir"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("saved_at", T.StringType()),
    T.StructField("meta", T.StringType()),
])


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _record(self, name: str, kind: str, path: str, meta: dict | None) -> None:
        row = (name, kind, path, dt.datetime.now(dt.timezone.utc).isoformat(), json.dumps(meta or {}))
        (self.spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.root}/_manifest"))

    def save_model(self, name: str, model, meta: dict | None = None) -> str:
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        model.write().save(path)
        kind = f"{type(model).__module__}.{type(model).__name__}"
        self._record(name, kind, path, meta)
        return path

    def save_table(self, name: str, df: DataFrame, meta: dict | None = None) -> str:
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self._record(name, "table", path, meta)
        return path

    def manifest(self) -> DataFrame:
        return read_json_log(self.spark, f"{self.root}/_manifest", MANIFEST_SCHEMA)

    def latest(self, name: str):
        rows = (self.manifest().where(F.col("name") == name)
                .orderBy(F.col("saved_at").desc()).limit(1).collect())
        return rows[0] if rows else None

    def has(self, name: str) -> bool:
        return self.latest(name) is not None

    def meta(self, name: str) -> dict:
        entry = self.latest(name)
        return json.loads(entry.meta) if entry else {}

    def load(self, name: str):
        entry = self.latest(name)
        if entry is None:
            raise KeyError(f"no saved entry named {name!r} under {self.root}")
        if entry.kind == "table":
            return self.spark.read.parquet(entry.path)
        module, _, cls = entry.kind.rpartition(".")
        return getattr(importlib.import_module(module), cls).load(entry.path)


def read_json_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An appended JSON table; empty only if its folder is missing, any other error is raised."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def registry_for(spark: SparkSession, tables_dir: str, tag: str = "") -> ModelRegistry:
    """The registry for models trained on one input table folder.

    It lies in the folder that ``spark.roadsight.modelDir`` names, where later
    applications find it; without that setting it lasts as long as the
    application's checkpoint folder.  Its key holds the input files' names,
    sizes and times, so a rewritten input gets a fresh registry.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
             .load(f"{tables_dir.rstrip('/')}/offence_reports.parquet").select("path", "length", "modificationTime"))
    listing = "\n".join(sorted(f"{f.path}|{f.length}|{f.modificationTime}" for f in files.collect()))
    key = hashlib.sha1(f"{listing}|{tag}".encode()).hexdigest()[:16]
    root = spark.conf.get(MODEL_DIR_SETTING, None) or f"{checkpoint_dir(spark)}/roadsight/models"
    return ModelRegistry(spark, f"{root.rstrip('/')}/{key}")
