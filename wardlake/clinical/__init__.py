"""Clinical business logic implemented as DataFrame transformations."""
