"""Input schemas and readers, header-bound CSV reading and persistent snapshot tables."""
