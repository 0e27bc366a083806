"""Entity resolution: group postings into positions and company names into companies."""
