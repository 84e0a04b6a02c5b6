"""Feature tables, declared as lazy query plans over the event logs."""
