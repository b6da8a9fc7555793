"""Jobs composed from the operators: loads, monitoring runs, dashboards, views."""
