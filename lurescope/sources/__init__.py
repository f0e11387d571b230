"""Sources and sinks: all code that depends on file formats or directory layouts."""
