"""DataFrame transformations that are independent of storage paths and make no network requests."""
