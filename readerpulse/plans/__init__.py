"""Named jobs over a folder of input tables, the whole run, restart and backfill."""
