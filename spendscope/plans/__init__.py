"""Whole jobs over a folder of tables, one function per report.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``contract_actions.parquet``, ``contract_inventory.parquet``, ...), plus
keyword parameters, and returns a DataFrame. Jobs that publish tables write
them below ``out_dir``, by default a fresh folder under the session's shared
folder (``spark.checkpoint.dir``), and return what they wrote.

Several jobs ship a DuckDB SQL statement of the same result as a ``.sql``
file beside this module; ``expected_sql(name)`` returns it.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB SQL that states the result of job ``name`` over tables named as in the folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    """Jobs that have an expected-result SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
