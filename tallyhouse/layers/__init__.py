"""Business rules for the silver and gold layers, implemented as DataFrame transformations."""
