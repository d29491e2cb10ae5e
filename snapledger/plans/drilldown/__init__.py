"""Voter counts for chains of facet filters, and the serving tables that speed them up."""
