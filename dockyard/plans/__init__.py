"""Models and jobs composed from the operators: staging frames, warehouse
tables, the daily load and the reports built on them."""
