"""Tables, the message log, provider fetches and warehouse sinks."""
