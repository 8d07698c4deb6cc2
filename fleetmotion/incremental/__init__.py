"""Tables that are updated incrementally with each load, without reprocessing their history."""
