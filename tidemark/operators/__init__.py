"""DataFrame -> DataFrame operators: checksums, nesting, envelopes, pages, packs."""
