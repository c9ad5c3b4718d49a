"""Scans and sinks: master snapshots, raw sheet tables, delimited files and
workbooks in; rejects, audit records and plan snapshots out."""
