"""End-to-end jobs.

Each module holds DataFrame functions (tables in, next table out), table-level
entry points ``name(spark, root)`` reading ``<root>/<table>.parquet``, and
``run_*`` functions that write the next table states:

  time_off    rolling upsert, soft deletes against the full report, pruning, audits
  report      HR time-off report pages to keyed request rows, rejects, label audit
  profiles    profile and group change logs, retention pruning, work locations
  contacts    contact-directory sync plan, request chunks and bodies
  duty_logs   hours-of-service logs and telematics users
  devices     device-status snapshots, last positions, location mirroring
  telematics  periodic telematics feeds and exception audits
  vehicles    flat vehicle table from JSON text columns
  grading     positional CSV drops of grading results and their audit
"""
