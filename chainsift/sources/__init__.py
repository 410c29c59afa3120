"""Data sources and sinks: input files, stored tables, stream outputs and topics."""
