"""End-to-end jobs built from the operators: studies, reports and data quality."""
