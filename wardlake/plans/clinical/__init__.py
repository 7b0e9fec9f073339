"""Clinical dashboard, cohort and operational queries."""
