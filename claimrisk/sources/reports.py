"""Publish a bundle of named DataFrames and read its parts back."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from claimrisk.runtime.sessions import run_concurrently
from claimrisk.schemas import Schema, to_ddl
from claimrisk.sources.versions import Version, VersionedFolder


def publish_bundle(
    folder: str,
    parts: Mapping[str, DataFrame],
    file_format: Literal["json", "parquet"] = "json",
    **details: Any,
) -> Version:
    """Write the parts in parallel and atomically replace the folder's previous bundle.

    JSON parts have one record per line, with explicit nulls. A sorted DataFrame keeps its order when its files are
    read in name order. The manifest records each part's schema, along with ``details``.
    """
    spark = next(iter(parts.values())).sparkSession
    output = VersionedFolder(spark, folder)
    draft = output.draft()

    def write_part(name: str) -> None:
        parts[name].write.format(file_format).option("ignoreNullFields", False).save(
            draft.path(name)
        )

    run_concurrently(spark, *(partial(write_part, name) for name in parts))
    schemas = {name: dict(df.dtypes) for name, df in parts.items()}
    return output.commit(draft, file_format=file_format, parts=schemas, **details)


def read_part(
    spark: SparkSession, bundle: Version, name: str, schema: Schema | None = None
) -> DataFrame:
    """Read one part of a published bundle using ``schema`` or its recorded schema, without schema inference."""
    reader = spark.read.format(bundle.details["file_format"]).option("mode", "FAILFAST")
    return reader.schema(to_ddl(schema or bundle.details["parts"][name])).load(
        bundle.path(name)
    )


def read_report(
    spark: SparkSession, folder: str, name: str, schema: Schema | None = None
) -> DataFrame:
    """Read one part of the latest bundle published in ``folder``."""
    return read_part(spark, VersionedFolder(spark, folder).current(), name, schema)
