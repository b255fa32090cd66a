"""Jobs that write to the warehouse. Each can be rerun, or restarted after a failure, without duplicating rows."""
