"""Near-duplicate document detection using DartMinHash."""
