"""Entity resolution for duplicate people, events and institutions that exact keys fail to match."""
