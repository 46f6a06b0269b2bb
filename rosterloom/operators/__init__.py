"""Generic DataFrame transformations with no roster-specific logic."""
