"""Persistent named views that make job results queryable from other sessions."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from packhouse.sources import filesystem
from packhouse.sources.csv_files import read_external_csv
from packhouse.sources.versioned import VersionedTable

_VIEW_NAME_PATTERN = re.compile(r"[a-z_][a-z0-9_]*")
# A view with only this column stores the definition of an external CSV source instead of data.
_CSV_DEFINITION = "_csv_definition"


class ViewCatalog:
    """A catalog of views in a directory on shared storage, readable from any session.

    Republishing a view replaces it atomically and does not affect other views. As in SQL, names are
    case-insensitive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = filesystem.locate(spark, folder)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as the view ``name`` and return the stored data."""
        self._table(name).replace(df)
        return self.read(name)

    def publish_csv(
        self, name: str, path: str, fields: Sequence[tuple[str, str]], **options
    ) -> DataFrame:
        """Publish a CSV file or directory as an external view, without copying the data.

        ``fields`` gives the schema as (name, type) pairs.
        """
        definition = json.dumps([filesystem.locate(self.spark, path), fields, options])
        return self.publish(
            name, self.spark.sql(f"SELECT ? AS {_CSV_DEFINITION}", [definition])
        )

    def read(self, name: str) -> DataFrame:
        """Return the current contents of a view."""
        df = self._table(name).read()
        if df.columns != [_CSV_DEFINITION]:
            return df
        path, fields, options = json.loads(df.first()[0])
        return read_external_csv(self.spark, path, fields, **options)

    def attach(self) -> list[str]:
        """Register all published views as temporary views in this session; return their names."""
        names = filter(_VIEW_NAME_PATTERN.fullmatch, filesystem.names_in(self.folder))
        published_names = [name for name in names if self._table(name).version()]
        for name in published_names:
            self.read(name).createOrReplaceTempView(name)
        return published_names

    def _table(self, name: str) -> VersionedTable:
        if not _VIEW_NAME_PATTERN.fullmatch(name.lower()):
            raise ValueError(f"{name!r} is not a plain SQL name")
        return VersionedTable(self.spark, f"{self.folder}/{name.lower()}")
