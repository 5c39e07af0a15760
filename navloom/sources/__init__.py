"""Dataset definitions, plus readers and writers for each storage layer."""
