"""DuckDB SQL stating what a job returns, one ``<job>.sql`` file beside the job modules.

The SQL reads views named after the raw tables (payment_transactions,
companies, promotions, payment_requests, request_payments, transaction_export_lines) and is
used by the tests to check the Spark jobs on small tables.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """SQL text of the job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """Every job's SQL, keyed by job name."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
