"""Sources and sinks: store exports, web-shop CSV lines, the rules sheet, table writers."""
