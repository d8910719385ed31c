"""Reading and writing bars: tables, bar files, generated bars and sinks."""
