"""Load plans that move rows from a source into the warehouse, with steps ordered to be safe to interrupt and retry."""
