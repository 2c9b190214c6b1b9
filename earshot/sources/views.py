"""SQL views of users and their devices, kept up to date by the store.

Each store has its own namespace in the Spark catalog. A writer that commits users or devices points the
wide view at the new folders. The narrow view selects from the wide one, so both update atomically.
Opening a store *attaches* it to the session: the unqualified view names become aliases for the views in its
namespace and are resolved on every query. All sessions that share the catalog therefore see each commit.

Data outside a persistent store gets a session-scoped temporary view, which never replaces the views of an
attached store.
"""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot.schema import DEVICES, USERS, Table
from earshot.sources.tables import Source, read_table

NARROW_VIEW = "user_devices"
WIDE_VIEW = "user_device_info"
UNSTORED_PREFIX = "unstored_"

VIEWED_TABLES = (USERS.name, DEVICES.name)
_WIDE_VIEW_COLUMNS = (
    "user_id",
    "name AS user_name",
    "email",
    "device_type",
    "location",
    "registration_date",
    "device_id",
    "device_name",
    "device_model",
    "last_used",
    "purchase_date",
)
_NARROW_VIEW_COLUMNS = (
    "user_name AS name",
    "email",
    "device_type",
    "location",
    "device_name",
    "device_model",
)

_ATTACHED_NAMESPACE_KEY = "spark.earshot.attachedNamespace"
_VIEW_LOCK = threading.Lock()


def read_devices_with_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Read devices inner-joined to their owners on `user_id`."""
    return read_table(spark, source, DEVICES).join(
        read_table(spark, source, USERS), "user_id"
    )


def define_view(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Create or replace a temporary view over the current state of `source` and return it.

    While a store is attached, the view is named `unstored_<name>`. Threads share view names, so the view
    is created and read under one lock.
    """
    df = read_devices_with_owners(spark, source).selectExpr(*_WIDE_VIEW_COLUMNS)
    if name == NARROW_VIEW:
        df = df.selectExpr(*_NARROW_VIEW_COLUMNS)
    with _VIEW_LOCK:
        if df.sparkSession.conf.get(_ATTACHED_NAMESPACE_KEY, None):
            name = UNSTORED_PREFIX + name
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)


class CatalogViews:
    """Manages the wide and narrow views in the catalog `namespace` of the store at `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        slug = re.sub(r"[^a-z0-9]+", "_", root.rpartition("/")[2].lower())[:40]
        self.namespace = (
            f"earshot_{slug}_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
        )
        self._wide, self._narrow = (
            f"{self.namespace}.{name}" for name in (WIDE_VIEW, NARROW_VIEW)
        )

    def exist(self) -> bool:
        """Check whether any session sharing this catalog has created the views."""
        catalog = self._spark.catalog
        return catalog.databaseExists(self.namespace) and catalog.tableExists(
            self._narrow
        )

    def show(self, folders_by_table: Mapping[str, Sequence[str]]) -> None:
        """Create or update the views to read the given folders. This is a no-op if they already do."""
        devices_sql, users_sql = (
            _build_relation_sql(table, folders_by_table[table.name])
            for table in (DEVICES, USERS)
        )
        query = f"SELECT {', '.join(_WIDE_VIEW_COLUMNS)} FROM ({devices_sql}) JOIN ({users_sql}) USING (user_id)"
        run_sql = self._spark.sql
        if not self.exist():
            run_sql(
                f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {_quote_sql_literal(self._root + '/views')}"
            )
            run_sql(f"CREATE OR REPLACE VIEW {self._wide} AS {query}")
            narrow_query = f"SELECT {', '.join(_NARROW_VIEW_COLUMNS)} FROM {self._wide}"
            run_sql(f"CREATE VIEW IF NOT EXISTS {self._narrow} AS {narrow_query}")
        elif not any(
            query in row for row in run_sql(f"DESCRIBE EXTENDED {self._wide}").collect()
        ):
            # Use ALTER VIEW: replacing a view drops it first, so a concurrent reader could find it missing.
            run_sql(f"ALTER VIEW {self._wide} AS {query}")

    def attach(self) -> None:
        """Alias the session's unqualified view names to these catalog views."""
        with _VIEW_LOCK:
            if self._spark.conf.get(_ATTACHED_NAMESPACE_KEY, None) != self.namespace:
                for name in (NARROW_VIEW, WIDE_VIEW):
                    query = f"SELECT * FROM {self.namespace}.{name}"
                    self._spark.sql(
                        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}"
                    )
                self._spark.conf.set(_ATTACHED_NAMESPACE_KEY, self.namespace)

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a view."""
        return self._spark.table(f"{self.namespace}.{name}")


def _build_relation_sql(table: Table, folders: Sequence[str]) -> str:
    """Build a query that selects a table's rows from the given Parquet folders."""
    if not folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
        )
        return f"SELECT {null_columns} WHERE false"
    escaped_paths = (folder.replace("`", "``") for folder in folders)
    return " UNION ALL ".join(
        f"SELECT {', '.join(table.columns)} FROM parquet.`{path}`"
        for path in escaped_paths
    )


def _quote_sql_literal(text: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
