"""Query plans: the warehouse load, the questions, reports and legacy-bundle jobs."""
