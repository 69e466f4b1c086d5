"""DataFrame steps: cleansing, numbering, catalogue, matching, dictionaries, validation, reconciliation."""
