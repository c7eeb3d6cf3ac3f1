"""Spark jobs that turn periodic health-centre roster extracts into audited layers.

Raw landing rows become a period-partitioned raw layer, a cleaned twelve-column
layer, a deduplicated and enriched master with a duplicate quarantine and
yearly September extracts, and an audit that reconciles the layers.  Analytics
over the master (enrolment flows, quality profiles, forecasts) build on the same
DataFrames.
"""

from rosterflow.config import DEFAULT_RULES, RosterRules

__all__ = ["DEFAULT_RULES", "RosterRules"]
