"""Jobs built from the operators: the KPI job, described jobs, ready-made queries."""
