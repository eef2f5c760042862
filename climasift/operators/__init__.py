"""Generic DataFrame operators for numeric columns, with no weather-specific logic."""
