"""Stage plans (clean, segment, model, report), the resumable full run, and the named queries."""
