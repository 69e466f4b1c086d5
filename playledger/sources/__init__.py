"""Inputs and stores: report layouts and parser, table readers, stage stores, the named-table catalog."""
