"""Named tables in a workspace: one database per layer, tables stored under a shared root.

A `Workspace` replaces hard-coded catalog, schema and file-area names: it names a
shared folder (any Hadoop-compatible URI) for landed files, tables and job state,
and a prefix for the per-layer databases. Tables are written as external
Parquet tables registered in the session catalog, so they survive the session
and can be re-registered from their path.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Workspace:
    """A shared folder for one deployment of the pipeline."""

    root: str
    prefix: str = "shoken"

    def __post_init__(self):
        _ident(self.prefix)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def landing(self, table: str) -> str:
        return self.path("landing", table)

    def table_path(self, layer: str, name: str) -> str:
        return self.path(layer, name)

    def state(self, name: str) -> str:
        return self.path("_state", name)

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{_ident(layer)}"

    def table_name(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{_ident(name)}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory.

    When `spark.checkpoint.dir` is unset, a folder under the warehouse directory
    (where the session keeps its tables, shared storage on a cluster) is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        base = configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(base)
        current = sc.getCheckpointDir()
    return current


def noted(spark: SparkSession, path: str) -> str | None:
    """The text that `note` stored at `path`, or None: jobs that can be restarted ask it which steps are done."""
    try:
        return spark.read.schema("note string").parquet(path).first()["note"]
    except (AnalysisException, TypeError):  # no such folder, or one whose only row was never written
        return None


def note(spark: SparkSession, path: str, text: str) -> None:
    """Record at `path`, a folder of its own, that a step is done."""
    spark.createDataFrame([(text,)], "note string").coalesce(1).write.mode("overwrite").parquet(path)


def session_workspace(spark: SparkSession, label: str) -> Workspace:
    """A fresh workspace under the session's reliable checkpoint directory (a shared folder on a cluster).

    Its databases get a prefix of their own, so two workspaces in one session
    never share table names.
    """
    base = ensure_checkpoint_dir(spark)
    tag = uuid.uuid4().hex[:12]
    return Workspace(f"{base.rstrip('/')}/{_ident(label)}-{tag}", prefix=f"shoken_{_ident(label)}_{tag}")


def ensure_database(spark: SparkSession, ws: Workspace, layer: str) -> str:
    db = ws.database(layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION {_sql_string(ws.path(layer))}")
    return db


def apply_comments(spark: SparkSession, full_name: str, comment: str | None = None,
                   column_comments: dict[str, str] | None = None, properties: dict[str, str] | None = None) -> None:
    """Set the table comment, column comments and table properties (re-run after every overwrite)."""
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {full_name} IS {_sql_string(comment)}")
    for col, text in (column_comments or {}).items():
        spark.sql(f"ALTER TABLE {full_name} ALTER COLUMN `{col}` COMMENT {_sql_string(text)}")
    if properties:
        props = ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {full_name} SET TBLPROPERTIES ({props})")


def record_settings(spark: SparkSession, ws: Workspace, layer: str, name: str, comment: str,
                    column_comments: dict[str, str], properties: dict[str, str]) -> None:
    """Keep comments and properties of a table in the workspace and apply them, now and after every overwrite."""
    settings = {"comment": comment, "column_comments": column_comments, "properties": properties}
    note(spark, ws.state(f"settings/{layer}.{name}"), json.dumps(settings, ensure_ascii=False))
    apply_comments(spark, ws.table_name(layer, name), **settings)


def _restore_settings(spark: SparkSession, ws: Workspace, layer: str, name: str) -> None:
    settings = noted(spark, ws.state(f"settings/{layer}.{name}"))
    if settings:
        apply_comments(spark, ws.table_name(layer, name), **json.loads(settings))


def save_table(df: DataFrame, ws: Workspace, layer: str, name: str, *, partition_by=(), bucket_by: tuple | None = None,
               mode: str = "overwrite", comment: str | None = None, column_comments: dict[str, str] | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Write `df` as the table `<prefix>_<layer>.<name>`, creating the database if needed; returns a scan of it.

    `bucket_by=(n, column)` hash-buckets the files on a join key: two tables
    bucketed alike on that key join without a shuffle. Comments and properties
    are applied after the write, because an overwrite replaces the table
    definition and drops them; those that `record_settings` keeps come last.
    """
    spark = df.sparkSession
    ensure_database(spark, ws, layer)
    full = ws.table_name(layer, name)
    writer = df.write.mode(mode).format("parquet").option("path", ws.table_path(layer, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        n, key = bucket_by
        writer = writer.bucketBy(int(n), key).sortBy(key)
    writer.saveAsTable(full)
    apply_comments(spark, full, comment, column_comments, properties)
    _restore_settings(spark, ws, layer, name)
    return spark.table(full)


def _layout(spark: SparkSession, full_name: str) -> dict:
    """How the files of a table are divided, as `save_table` takes it."""
    columns = spark.catalog.listColumns(full_name)
    bucketed = [c.name for c in columns if c.isBucket]
    buckets = spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").where("col_name = 'Num Buckets'").first() if bucketed else None
    return {"partition_by": [c.name for c in columns if c.isPartition],
            "bucket_by": [int(buckets["data_type"]), bucketed[0]] if buckets else None}


def _rewrite(spark: SparkSession, ws: Workspace, label: str, rows: Callable[[], DataFrame],
             save: Callable[[DataFrame, dict], None], layout: Callable[[], dict] = dict) -> None:
    """Store `rows()` whole, then let `save` put them in the place of the old ones."""
    state = ws.state(f"rewrite/{label}")
    pending = noted(spark, state)
    if not pending:
        staged = {"path": f"{state}-{uuid.uuid4().hex}", "layout": layout()}
        rows().write.parquet(staged["path"])
        note(spark, state, json.dumps(staged))
    else:
        staged = json.loads(pending)
    save(spark.read.parquet(staged["path"]), staged["layout"])
    note(spark, state, "")
    if not pending:
        folder = spark._jvm.org.apache.hadoop.fs.Path(staged["path"])
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def rewrite_table(spark: SparkSession, ws: Workspace, layer: str, name: str,
                  change: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Overwrite a table with what `change` makes of its rows, in the same layout and with its settings.

    The new rows are stored whole before the table is touched. After a stop in between, the next
    call finishes from the stored rows, so none are lost. A bucket is sorted and written by one task.
    """
    full = ws.table_name(layer, name)

    def save(rows: DataFrame, layout: dict) -> None:
        bucket_by = layout.get("bucket_by")
        save_table(rows.repartition(*bucket_by) if bucket_by else rows, ws, layer, name, **layout)

    _rewrite(spark, ws, f"{layer}.{name}", lambda: change(spark.table(full)), save, lambda: _layout(spark, full))


def rewrite_files(spark: SparkSession, ws: Workspace, layer: str, *parts: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """The same for a folder of Parquet files in a layer of the workspace, such as one version of a table."""
    path = ws.path(layer, *parts)
    _rewrite(spark, ws, ".".join([layer, *parts]), lambda: change(spark.read.parquet(path)),
             lambda rows, _: rows.write.mode("overwrite").parquet(path))


def stored_table(df: DataFrame, layer: str, name: str, ws: Workspace | None = None, comment: str | None = None) -> DataFrame:
    """Write `df` as a table of `ws`, or of a fresh workspace of the session, and return the stored rows."""
    return save_table(df, ws or session_workspace(df.sparkSession, layer), layer, name, comment=comment)


def register_table(spark: SparkSession, ws: Workspace, layer: str, name: str) -> DataFrame:
    """Register an existing table folder of the workspace in this session (after a restart).

    Table names are scoped by the workspace prefix; give each workspace used in
    one session its own prefix (as `session_workspace` does).
    """
    ensure_database(spark, ws, layer)
    full = ws.table_name(layer, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING parquet LOCATION {_sql_string(ws.table_path(layer, name))}")
    spark.sql(f"REFRESH TABLE {full}")
    _restore_settings(spark, ws, layer, name)
    return spark.table(full)


def register_external(spark: SparkSession, ws: Workspace, layer: str, name: str, location: str) -> str:
    """Register existing Parquet files as the table `<prefix>_<layer>.<name>`; returns its full name."""
    ensure_database(spark, ws, layer)
    full = ws.table_name(layer, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING parquet LOCATION {_sql_string(location)}")
    return full


def table_properties(spark: SparkSession, full_name: str) -> dict[str, str]:
    """The table properties recorded in the catalog."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect()}


def table_comments(spark: SparkSession, full_name: str) -> tuple[str | None, dict[str, str]]:
    """The table comment and the column comments recorded in the catalog."""
    table = spark.catalog.getTable(full_name)
    cols = {c.name: c.description for c in spark.catalog.listColumns(full_name) if c.description}
    return table.description, cols
