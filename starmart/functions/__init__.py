"""Column expressions: time-zone-free stamps, exact decimal ratios, calendar names."""
