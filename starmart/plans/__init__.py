"""Plans of the warehouse: extracts, measures, the load, the KPI reports and checks."""
