"""Loads that write their table, check what was written, and only then make it visible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators import checks
from tillhouse.session import fresh_work_dir
from tillhouse.sources.store import TableStore


def computed_once(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written to the shared work folder and read back, for plans that read them more than once."""
    path = fresh_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_table(table: str, rows: DataFrame, required: Sequence[str], key: str | None = None,
               quarantine: DataFrame | None = None, references: dict[str, tuple[DataFrame, str]] | None = None,
               store: TableStore | None = None) -> DataFrame:
    """Replace ``table`` with ``rows`` and return it as readers see it.

    The checks read the written files, so nothing is computed twice: no
    ``required`` column is NULL, ``key`` is unique, and each column of ``references``
    is found in its (table, column).  A failed check raises and leaves the
    previous table in place.  Rejected rows go to ``<table>_quarantine`` in the
    same commit.  Without a ``store``, the tables go to a new folder under the shared work folder.
    """
    store = store or TableStore(rows.sparkSession, fresh_work_dir(rows.sparkSession, table))
    tables = {table: rows} if quarantine is None else {table: rows, f"{table}_quarantine": quarantine}
    staged = store.stage(f"load {table}", tables)
    written = staged.read(table)
    found = {f"{table} NOT NULL": checks.null_violations(written, required, required[:1])}
    if key:
        found[f"{table} unique {key}"] = checks.duplicate_keys(written, key)
    for column, (known, known_key) in (references or {}).items():
        found[f"{table} foreign key {column}"] = checks.orphan_references(written, column, known, known_key)
    checks.require_all_empty(found)
    store.commit(staged)
    return store.read(table)
