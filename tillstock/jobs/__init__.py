"""Job entry points that read a source, compute reports and write them to a destination folder."""
