"""Sources and sinks: input tables, scraper files, exports and stored state."""
