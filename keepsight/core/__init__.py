"""Domain-independent utilities for load balancing and fault tolerance on large clusters."""
