"""Star schema reporting: the dashboard, load reports, rollups and ad hoc SQL."""
