"""Record-level operators built from DataFrame transformations."""
