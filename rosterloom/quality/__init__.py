"""Data quality audits of deliveries and the store, for those who enter and load the sheets."""
