"""Jobs: each wires operators to source tables and targets and returns its result."""
