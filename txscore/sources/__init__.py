"""Sources and sinks: message tables and streams, card CSV, stored models."""
