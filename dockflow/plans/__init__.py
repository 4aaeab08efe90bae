"""The station availability tables, composed from the generic operators."""
