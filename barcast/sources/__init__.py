"""Sources and sinks: input tables, quote files, CSV buffers, warehouse tables and databases."""
