"""Data quality and cleaning audits, and reports on flight delays by location and time."""
