"""Jobs that modify a warehouse: setup, loads, builds and refreshes."""
