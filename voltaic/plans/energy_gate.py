"""The fourteen declared data tests of the energy models.

Errors stop the recommendation step and everything after it; the one
warning (an area-year without an access value) is reported but lets the run
continue.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from voltaic.operators.quality import WARN, Check, quality_report

ENERGY_CHECKS = [
    Check("not_null", "energy_access_by_year", "country_code"),
    Check("not_null", "energy_access_by_year", "year"),
    Check("not_null", "energy_access_by_year", "electricity_access_pct", severity=WARN),
    Check("not_null", "monthly_climate", "country_code"),
    Check("not_null", "monthly_climate", "year"),
    Check("not_null", "displacement_rates", "country_code"),
    Check("not_null", "displacement_rates", "year"),
    Check("not_null", "resilience_scores", "country_code"),
    Check("not_null", "resilience_scores", "year"),
    Check("not_null", "resilience_scores", "resilience_priority_score"),
    Check("not_null", "deployment_targets", "country_code"),
    Check("not_null", "deployment_targets", "deployment_priority_rank"),
    Check("unique", "deployment_targets", "country_code"),
    Check("accepted_values", "deployment_targets", "priority_tier", values=("CRITICAL", "HIGH", "MEDIUM", "LOW")),
]


def energy_quality_gate(models: Mapping[str, DataFrame], counted: Mapping[str, int] | None = None) -> DataFrame:
    """One row per test: test, severity, failures, status; ``counted`` as in :func:`quality_report`."""
    return quality_report(ENERGY_CHECKS, models, counted)
