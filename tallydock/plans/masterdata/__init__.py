"""Master data missing from both source systems: shared product and customer keys, and cleaned customer records."""
