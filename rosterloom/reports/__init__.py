"""Reports on events, sponsors, people and institutions.

Reports that take tables accept both newly built tables and tables read from a store.
"""
