"""Sources and sinks: fill records, stored API pages, exported CSV lines and files."""
