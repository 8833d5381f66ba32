"""Business logic of the reaction service, implemented as DataFrame transformations."""
