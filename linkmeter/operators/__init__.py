"""DataFrame transformations that do not depend on storage locations or the current time."""
