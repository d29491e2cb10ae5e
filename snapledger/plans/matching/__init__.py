"""Entity resolution: find the registrations that belong to the same person."""
