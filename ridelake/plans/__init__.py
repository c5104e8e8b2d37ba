"""Multi-step jobs: the scheduled refresh, incremental upserts and runnable jobs."""
