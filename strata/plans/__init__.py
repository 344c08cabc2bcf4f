"""Typed loads, reporting tables, reports and whole-warehouse runs.

Reference SQL for a query, where its result can be stated in plain SQL, lives
in ``plans/sql/<query>.sql`` for the typed loads and in
``plans/report_sql.py`` for the reports (DuckDB dialect over tables named like
the raw feeds); the tests use it as an independent statement of the result.
"""

from __future__ import annotations

from importlib import resources
