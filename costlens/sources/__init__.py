"""Sources and sinks: API responses, topic records, landing objects, exports, layer tables, serving tables."""
